"""Find passwords, keys and tokens in texts by way of a trigram index.

Most rules can match only where certain runs of three characters stand. Each rule's
expression is turned into a condition on such trigrams; an inverted index tells
which documents meet it, and only their texts are searched. Rules without such
trigrams search all texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.store import written


class Rule(NamedTuple):
    """What to search for: of the matches, those count whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
MOST_STRINGS = 64
#: A condition on trigrams: of each inner list, one string's trigrams must all be there.
Condition = list[list[list[str]]]


def trigram_condition(pattern: str) -> Condition:
    """What trigrams, in lower case, a text must hold for ``pattern`` to match; empty if none."""
    clauses: Condition = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            # A string that holds all trigrams of another adds nothing.
            clauses.append(sorted(sorted(s) for s in sets if not any(other < s for other in sets)))

    def strings_of(tokens) -> set[str] | None:
        """All strings that the tokens match, if they are few."""
        out = {""}
        for code, value in tokens:
            if code is op.LITERAL:
                own = {chr(value).lower()}
            elif code is op.IN and all(c is op.LITERAL for c, _ in value):
                own = {chr(v).lower() for _, v in value}
            elif code is op.SUBPATTERN:
                own = strings_of(value[3])
            elif code is op.BRANCH:
                parts = [strings_of(branch) for branch in value[1]]
                own = None if None in parts else set().union(*parts)
            elif code is op.MAX_REPEAT and value[1] == 1:
                own = strings_of(value[2])
                own = own and own | {""}
            else:
                own = None
            if own is None or len(out) * len(own) > MOST_STRINGS:
                return None
            out = {a + b for a, b in product(out, own)}
        return out

    open_strings = {""}
    for token in _parser.parse(pattern):
        own = strings_of([token])
        if own is None or len(open_strings) * len(own) > MOST_STRINGS:
            close(open_strings)
            open_strings = own or {""}
        else:
            open_strings = {a + b for a, b in product(open_strings, own)}
    close(open_strings)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str], doc_id: str, text: str) -> DataFrame:
    """(trigram, doc_id): which documents hold which of the ``trigrams`` in either case."""
    low = docs.select(F.col(doc_id).alias("doc_id"), F.lower(text).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return written(low.select(F.explode(held).alias("trigram"), "doc_id"), "trigrams")


def candidates(index: DataFrame, conditions: dict[str, Condition]) -> DataFrame:
    """(doc_id, kinds): the rules whose condition a document's trigrams meet."""
    def met(condition: Condition) -> Column:
        every = lambda string: reduce(Column.__and__, [F.array_contains("held", t) for t in string])
        return reduce(Column.__and__, [reduce(Column.__or__, map(every, clause)) for clause in condition])

    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(met(c), F.lit(kind)) for kind, c in conditions.items()]))
    return held.select(F.col("doc_id").alias("_id"), kinds.alias("_kinds")).where(F.size("_kinds") > 0)


def _spans(rule: Rule, rank: int) -> Column:
    """Places of the matches in column ``found_<kind>``: they stand between the pieces that a split leaves."""
    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["piece"])
        end = start + F.length(x["found"])
        long = F.length(F.regexp_extract(x["found"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(long, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    found = F.col(f"found_{rule.kind}")
    pieces = F.slice(F.split("_text", rule.pattern, -1), F.lit(1), F.size(found))
    none = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string>>)")
    spans = F.aggregate(F.arrays_zip(pieces.alias("piece"), found.alias("found")),
                        F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, *, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(``doc_id``, secrets) for every row of ``docs``.

    ``secrets`` lists the matches as (start, rank, end, kind) in the order of
    their start, then of the rules; places count characters, the end is exclusive.
    Matches of one rule do not overlap. Null texts count as empty. Repeated rows
    and ids are searched row by row; so are rows without an id.
    """
    conditions = {r.kind: c for r in rules if (c := trigram_condition(r.pattern))}
    trigrams = sorted({t for c in conditions.values() for clause in c for string in clause for t in string})
    rows = docs.select(F.col(doc_id).alias("_doc"), F.coalesce(text, F.lit("")).alias("_text"))
    if trigrams:
        chosen = candidates(trigram_index(rows, trigrams, "_doc", "_text"), conditions)
        rows = rows.join(chosen, F.col("_doc").eqNullSafe(F.col("_id")), "left").drop("_id")
    for rule in rules:
        found = F.regexp_extract_all("_text", F.lit(rule.pattern), F.lit(0))
        if rule.kind in conditions:
            found = F.when(F.array_contains("_kinds", rule.kind), found)
        rows = rows.withColumn(f"found_{rule.kind}", F.coalesce(found, F.expr("cast(array() as array<string>)")))
    spans = F.array_sort(F.concat(*[_spans(rule, rank) for rank, rule in enumerate(rules)]))
    return rows.select(F.col("_doc").alias(doc_id), spans.alias("secrets"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in each document of ``documents``."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
