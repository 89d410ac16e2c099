"""Match against a word list of any size using equi-joins instead of evaluating every rule.

Variants are joined to the tokens of a value. Each rule is indexed by one *anchor*, a substring
that any matching value must contain, and is evaluated only on values that produce that anchor:

* A literal word between boundaries is indexed by its longest run of word characters, which must
  also be a complete run in the value.
* A literal context rule is indexed by its short body. Short n-grams are generated only for values
  that contain a context word.
* Any other rule is indexed by a prefix of its ``needle`` (required substring). Values generate
  n-grams for each prefix width in use.

A rule without a needle, such as ``.*[xz]{9}``, has no anchor. These rules are grouped into batches
(``pack``) of one alternation each. They are evaluated individually only on values that match their
batch, or on which Java can't run the batch regex.

The expansion is broadcast if its measured size is small enough. Otherwise shuffle joins are used,
and batches and short anchors, which are hot keys, are salted across all tasks. Most *probes* (the
anchors and keys generated from values) have no match, so a bounded-size key filter built from the
word list drops them before the shuffle. Most of the word list has no match either, and is pruned
by a filter built from the few remaining probes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import quote
from namesieve.functions.regexes import (
    UNIX_LINES_FLAG,
    UNCOMBINABLE_SYNTAX,
    build_prefix_prefilter,
    rule_regex,
)
from namesieve.functions.terms import rule_pattern
from namesieve.functions.text import (
    is_long,
    longest_string,
    lookup_forms,
    may_be_variant,
    strip_separators,
    character_ngrams,
    tokenize,
    extract_words,
)
from namesieve.operators.joins import TABLE_BYTES, Lookup, with_join_hint, salted_join
from namesieve.operators.key_filter import KeyFilter, prefilter_by_keys
from namesieve.operators.matching.doubts import WARNING_KIND_EXPR, log_rule_warnings
from namesieve.operators.matching.engines import PYTHON, RE2, RegexEngines, is_short
from namesieve.operators.matching.expansion import Expansion
from namesieve.operators.matching.findings import Findings
from namesieve.operators.rules import context_alternation
from namesieve.operators.variants import token_lookup_keys_sql
from namesieve.session import (
    BROADCAST_BYTES,
    materialize,
    get_shuffle_partitions,
    get_size_limit,
    ensure_parallelism,
)
from namesieve.settings import CONTEXT_LENGTH, LEET, PATTERN, VARIANT

# Needle prefix widths. Longer anchors are more selective; fewer widths are cheaper.
_ANCHOR_WIDTHS = (0, 1, 2, 3, 5, 8)
_IS_COMMON_ANCHOR = "length(anchor) <= 3"
_RULES_PER_PACK = 64
# Per-row overhead of an exploded key, excluding the key text itself.
_BYTES_AROUND_KEY = "(octet_length(term) + 64L)"
# Most lookup keys contain symbols and most names don't. The filter stores only the length and
# symbols of such a key, which takes a few entries per term instead of a hundred.
_KEY_OUTLINE = (
    r"coalesce(length(key) || nullif(regexp_replace(key, r'\p{L}+', ''), ''), key)"
)


class JoinMatcher:
    """Matches values against an expansion of any size.

    Args:
        expansion: the rules and lookup keys, including the ``scope`` columns.
        scope: additional join keys that must be equal for a value and a term, such as their
            source.
    """

    def __init__(self, expansion: Expansion, scope: Sequence[str] = ()):
        self._disguises = expansion.disguises
        self._scope = list(scope)
        self._context = context_alternation(expansion.disguises)

        anchored_rules = _with_anchor(expansion.rules)
        lookup_keys = expansion.keys
        union_df = materialize(
            anchored_rules.unionByName(lookup_keys, allowMissingColumns=True)
        )
        self._rules = union_df.where("valid").drop("keys", "fixed", "valid")
        self._keys = union_df.selectExpr(
            *self._scope, "term", "origin", "explode(keys) AS key"
        )

        is_substring = "valid AND anchor_kind = 'part'"
        self._widths, self._n_anchorless, engines, n_warnings, n_bytes = (
            union_df.selectExpr(
                f"sort_array(collect_set(nullif(length(anchor), 0)) FILTER (WHERE {is_substring}))",
                f"count_if({is_substring} AND anchor = '')",
                "collect_set(engine) FILTER (WHERE valid)",
                f"count({WARNING_KIND_EXPR})",
                f"{TABLE_BYTES} + coalesce(sum(size(keys) * {_BYTES_AROUND_KEY}), 0)",
            ).first()
        )
        self.engines = RegexEngines(union_df.sparkSession, engines)
        self._is_small = n_bytes < get_size_limit(
            union_df.sparkSession, BROADCAST_BYTES
        )
        self._listed = (
            None if self._is_small else _build_probe_filter(self._rules, self._keys)
        )
        if n_warnings:
            rule_warnings = (
                union_df.selectExpr(f"{WARNING_KIND_EXPR} AS doubt", "term")
                .dropna()
                .distinct()
            )
            log_rule_warnings(
                rule_warnings.sortWithinPartitions("doubt", "term").toLocalIterator()
            )

    def hits(self, values: DataFrame) -> DataFrame:
        """See ``Screen.term_hits``."""
        return self._matches(values, self._rules).drop("found_in")

    def inspect(
        self, df: DataFrame, norms: Sequence[str], prefix: str = "_summary"
    ) -> tuple[DataFrame, list[Findings]]:
        """Match each distinct value once and join the match summaries back to the input rows."""
        values = df.selectExpr(
            *self._scope, f"explode(array({', '.join(norms)})) AS norm"
        )
        matches = self._matches(values.distinct(), self._rules.drop("term", "origin"))
        summaries = Lookup(self._summarize(matches), ["norm", *self._scope])
        norms_by_alias = {f"{prefix}_{i}": norm for i, norm in enumerate(norms)}
        join_keys = {
            alias: [norm, *self._scope] for alias, norm in norms_by_alias.items()
        }
        findings = [_findings(norm, alias) for alias, norm in norms_by_alias.items()]
        return summaries.attach_each(df, join_keys), findings

    def _matches(self, values: DataFrame, rules: DataFrame) -> DataFrame:
        """Match ``rules`` and all variants. ``found_in`` records which form a rule matched."""
        candidates, (in_norm, in_stripped) = self.engines.search(
            self._with_candidates(values.where("norm != ''"), rules),
            ["norm", strip_separators("norm")],
            self._context,
        )
        is_leet = f"{is_long('norm')} AND array_contains({tokenize('norm')}, variant)"
        confirmed_match = f"""CASE
            WHEN origin = 'leet' THEN if({is_leet}, array(('{LEET}', NULL)), NULL)
            WHEN variant IS NOT NULL
                THEN if({may_be_variant("norm")}, array(('{VARIANT}', NULL)), NULL)
            WHEN {in_norm} THEN array(('{PATTERN}', 'norm'))
            WHEN {in_stripped} THEN array(('{PATTERN}', 'squeezed')) END"""
        return candidates.selectExpr(
            "* EXCEPT (needle, body, variant)",
            f"coalesce(variant, {rule_pattern('shape', 'body', self._context)}) AS evidence",
            f"inline({confirmed_match}) AS (reason, found_in)",
        )

    def _with_candidates(self, values: DataFrame, rules: DataFrame) -> DataFrame:
        """Join each row of ``values`` to its candidate rules and variants."""
        if self._is_small:
            probe_df = values.repartition(get_shuffle_partitions(values.sparkSession))
            candidates = self._candidates(
                probe_df.selectExpr("*", "struct(*) AS _value"), rules
            )
            return candidates.selectExpr("_value.*", "* EXCEPT (_value)")
        # Shuffle a row ID instead of the text, which would be duplicated for every probe.
        values_with_id = materialize(
            values.selectExpr("*", "monotonically_increasing_id() AS _value")
        )
        candidates = materialize(
            self._candidates(ensure_parallelism(values_with_id), rules)
        )
        return values_with_id.join(with_join_hint(candidates), "_value").drop("_value")

    def _candidates(self, values: DataFrame, rules: DataFrame) -> DataFrame:
        """Pair each row's ``_value`` with the columns of each candidate rule or variant."""
        forms = f"array_distinct(array(norm, {strip_separators('norm')})) AS _forms"
        values = values.selectExpr("_value", *self._scope, "norm", forms)
        candidates = self._anchored_candidates(values, rules.where("anchor != ''"))
        if self._n_anchorless:
            candidates = candidates.unionByName(
                self._pack_candidates(values, rules.where("anchor = ''"))
            )
        candidates = candidates.unionByName(
            self._variant_candidates(values), allowMissingColumns=True
        )
        return candidates.drop("anchor", "anchor_kind", *self._scope)

    def _anchored_candidates(self, values: DataFrame, rules: DataFrame) -> DataFrame:
        def build_anchors_sql(form_anchors: str) -> str:
            return (
                f"array_distinct(flatten(transform(_forms, _form -> {form_anchors})))"
            )

        def build_ngrams_sql(widths: Sequence[int]) -> str:
            return f"concat({', '.join(character_ngrams('_form', width) for width in widths)})"

        context = quote(build_prefix_prefilter(self._disguises.context_words))
        context_ngrams = build_ngrams_sql(range(1, CONTEXT_LENGTH + 1))
        anchors_by_kind = {
            "run": build_anchors_sql(r"regexp_extract_all(_form, r'\w+|\W+', 0)"),
            "context": build_anchors_sql(
                f"if(regexp_like(_form, {context}), {context_ngrams}, array())"
            ),
        }
        if self._widths:
            anchors_by_kind["part"] = build_anchors_sql(build_ngrams_sql(self._widths))
        map_args = ", ".join(
            f"'{kind}', {anchors}" for kind, anchors in anchors_by_kind.items()
        )
        probes = values.selectExpr(
            "_value",
            *self._scope,
            f"explode(map({map_args})) AS (anchor_kind, anchors)",
        ).selectExpr("* EXCEPT (anchors)", "explode(anchors) AS anchor")
        join_keys = ["anchor", "anchor_kind"]
        if self._listed:
            probes = materialize(self._listed.passed(probes, ["anchor_kind", "anchor"]))
            rules = prefilter_by_keys(rules, probes, join_keys)
        return self._join(
            probes, _deduplicate_rules(rules), join_keys, is_hot=_IS_COMMON_ANCHOR
        )

    def _pack_candidates(self, values: DataFrame, rules: DataFrame) -> DataFrame:
        rules = _deduplicate_rules(rules)
        n_batches = self._n_anchorless // _RULES_PER_PACK + 1
        standalone_key = f"if(regexp_like(tail, {quote(UNCOMBINABLE_SYNTAX)}), shape || tail, '') AS alone"
        alternation = "array_join(collect_set(concat('(?:', tail, ')')), '|')"
        regex = f"""if(alone = '', concat('{UNIX_LINES_FLAG}', {alternation}),
                       min({rule_regex("shape", "tail", self._context)}))"""
        batched_rules = rules.selectExpr(
            "*", standalone_key, f"pmod(xxhash64(tail), {n_batches}) AS pack"
        )
        batches = batched_rules.groupBy(*self._scope, "engine", "alone", "pack").agg(
            F.collect_list(F.struct(*rules.columns)).alias("rules"),
            F.expr(regex).alias("regex"),
        )
        # Unlike regexp_like, regexp_instr caches its compiled pattern between rows.
        is_candidate = f"""exists(_forms, _form -> CASE
            WHEN engine = '{PYTHON}' OR engine = '{RE2}' AND NOT {is_short("_form")} THEN true
            ELSE regexp_instr(_form, regex) > 0 END)"""
        joined_df = self._join(values.drop("norm"), batches, [], is_hot="true")
        return joined_df.where(is_candidate).selectExpr("_value", "inline(rules)")

    def _variant_candidates(self, values: DataFrame) -> DataFrame:
        forms = f"array_distinct({lookup_forms('norm')})"
        keys = f"array_distinct({token_lookup_keys_sql('_form', self._disguises)})"
        pairs = f"transform({forms}, _form -> transform({keys}, _one -> (_form, _one)))"
        pairs_df = values.selectExpr(
            "_value", *self._scope, f"flatten({pairs}) AS _pairs"
        )
        probes = pairs_df.selectExpr(
            "* EXCEPT (_pairs)", "inline_outer(_pairs) AS (variant, key)"
        )
        variants = self._keys
        if self._listed:
            signatures = probes.selectExpr("*", f"{_KEY_OUTLINE} AS _text")
            probes = materialize(
                self._listed.passed(signatures, ["'key'", "_text"]).drop("_text")
            )
            variants = prefilter_by_keys(variants, probes, ["key"])
        return self._join(probes, variants, ["key"], is_hot="false").drop("key")

    def _join(
        self, probes: DataFrame, lookup_df: DataFrame, keys: list[str], is_hot: str
    ) -> DataFrame:
        keys = [*keys, *self._scope]
        if self._is_small:
            return probes.join(F.broadcast(lookup_df), keys or None)
        return salted_join(probes, lookup_df, keys, is_hot, spread_by="_value")

    def _summarize(self, hits: DataFrame) -> DataFrame:
        leet_position = f"array_position({tokenize('norm')}, evidence)"
        return hits.groupBy(*self._scope, "norm").agg(
            F.expr(
                "min(struct(found_in, evidence)) FILTER (WHERE found_in IS NOT NULL) AS rule"
            ),
            F.expr(
                f"size(collect_set(evidence) FILTER (WHERE reason = '{VARIANT}')) n_variants"
            ),
            F.expr(
                f"min_by(evidence, {leet_position}) FILTER (WHERE reason = '{LEET}') leet_token"
            ),
        )


def _with_anchor(rules: DataFrame) -> DataFrame:
    longest_word = longest_string(extract_words("needle"))
    width = (
        f"array_max(filter(array{_ANCHOR_WIDTHS}, _width -> _width <= length(needle)))"
    )
    anchor_map = f"""CASE
        WHEN fixed AND shape = 'word' THEN map('run', coalesce({longest_word}, needle))
        WHEN fixed AND shape = 'context' THEN map('context', left(needle, {CONTEXT_LENGTH}))
        ELSE map('part', left(needle, {width})) END"""
    return rules.selectExpr("*", f"explode({anchor_map}) AS (anchor_kind, anchor)")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules unless ``term`` is present. Many terms can yield the same short rule."""
    return rules if "term" in rules.columns else rules.distinct()


def _build_probe_filter(rules: DataFrame, keys: DataFrame) -> KeyFilter | None:
    """Build a filter on the kind and text of every anchor and key signature, across all scopes."""
    anchors = rules.selectExpr("anchor_kind AS kind", "anchor AS text")
    entries = anchors.union(keys.selectExpr("'key'", _KEY_OUTLINE)).distinct()
    return KeyFilter.of(materialize(entries), entries.columns)


def _findings(norm: str, summary_col: str) -> Findings:
    return Findings(
        norm=norm,
        conditions={
            PATTERN: f"({summary_col}.rule IS NOT NULL)",
            VARIANT: f"({summary_col}.n_variants > 0)",
            LEET: f"({summary_col}.leet_token IS NOT NULL)",
        },
        found_in=f"{summary_col}.rule.found_in",
        pattern=f"{summary_col}.rule.evidence",
        n_variants=f"{summary_col}.n_variants",
        leet_token=f"{summary_col}.leet_token",
    )
