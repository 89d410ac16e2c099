"""Two strategies for matching values against a word list.

A list of typical size is compiled into query plan constants (:mod:`.inline`), so that screening is
a projection. A list of any size can be expanded into tables and joined (:mod:`.joined`). Both
produce the same :class:`~namesieve.operators.matching.findings.Findings`.
"""
