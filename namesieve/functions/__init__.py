"""Spark SQL expression builders. They use only built-in functions, so all work runs in the JVM.

Each builder takes expressions as SQL strings, usually column names, and returns a SQL string for
``selectExpr``, ``where`` or ``expr``::

    names.selectExpr(f"{squeeze(fold('last_name'))} AS squeezed")

Strings are used instead of ``Column`` objects because a screen has hundreds of expression nodes,
and each ``Column`` operation takes several Py4J calls, adding seconds to every query and
micro-batch. Lambda variables start with an underscore to avoid shadowing columns.
"""
