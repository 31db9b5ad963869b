"""Finding secrets (passwords, keys, tokens) in documents.

A rule is a regular expression. Its mandatory three-letter substrings (trigrams) are derived as a
Boolean query: one of several branches must be there, each with all of its trigrams. An inverted
index holds, for every trigram that some rule asks for, the documents with it as bitmaps over
blocks of doc_ids. Intersecting a branch's bitmaps and uniting the branches gives the rule's
candidates, and only their texts are searched for it. A rule without mandatory trigrams, such as
a long run of hexadecimal digits, is searched for in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auspex.llm.stored import stored


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds secrets of a ``kind``; matches are leftmost and don't overlap, and count
    if their capture ``group`` has at least ``least`` characters. The pattern may start with
    ``(?i)``, which lets ASCII letters match in either case."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def _strings(parts) -> list[list[str]]:
    """The alternatives of a parsed pattern, each as the literal strings it must contain; an empty
    string at either end marks that other characters may stand there."""
    found = [[""]]
    for kind, value in parts:
        if kind is op.LITERAL:
            options = [[chr(value)]]
        elif kind is op.SUBPATTERN:
            options = _strings(value[-1])
        elif kind is op.BRANCH:
            options = [x for branch in value[1] for x in _strings(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is op.LITERAL:
            options = [[""], *_strings(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            options = [[*x, ""] if value[1] > 1 else x for x in _strings(value[2])]
        else:
            options = [["", ""]]
        # The last string of what came before and the first of what follows stand side by side.
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(found, options)]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams (in lower case) of which a text must contain all those of at least one set for
    ``pattern`` to match; an empty list if nothing is mandatory."""
    branches = [
        frozenset(s[i : i + 3].lower() for s in strings for i in range(len(s) - 2) if s[i : i + 3].isascii())
        for strings in _strings(regex.parse(pattern))
    ]
    return sorted(set(branches), key=sorted) if all(branches) else []


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: for every trigram and block of doc_ids a bitmap of the documents whose
    text has it, letters in either case. Documents without a doc_id count as number 0."""
    doc_id = F.coalesce("doc_id", F.lit(0))
    folded = docs.select(
        F.bitmap_bucket_number(doc_id).alias("block"), F.bitmap_bit_position(doc_id).alias("bit"), F.lower("text").alias("text")
    )
    there = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return (
        folded.select("block", "bit", F.explode(there).alias("trigram"))
        .groupBy("trigram", "block")
        .agg(F.bitmap_construct_agg("bit").alias("docs"))
    )


def candidates(index: DataFrame, rules: dict[str, list[frozenset[str]]]) -> DataFrame:
    """For every block of doc_ids a map from rule kind to the bitmap of its candidate documents."""
    asked = [(kind, n, len(branch), t) for kind, query in rules.items() for n, branch in enumerate(query) for t in sorted(branch)]
    queries = index.sparkSession.createDataFrame(asked, "kind string, branch int, needed int, trigram string")
    return (
        index.join(F.broadcast(queries), "trigram")  # a few rows for each rule
        .groupBy("kind", "branch", "needed", "block")
        .agg(F.bitmap_and_agg("docs").alias("docs"), F.count("*").alias("present"))
        .where("present = needed")
        .groupBy("block", "kind")
        .agg(F.bitmap_or_agg("docs").alias("docs"))
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list(F.struct("kind", "docs"))).alias("found"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as structs of start, place of the rule, kind and end (exclusive), in code points.

    The text between matches and the matches themselves alternate, so their lengths add up to
    the positions."""
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    span = "struct<start:int,place:int,kind:string,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, hit: Column) -> Column:
        begin = state["at"] + hit["gap"]
        end = begin + F.coalesce(hit["size"], F.lit(0))
        made = F.struct(begin.alias("start"), F.lit(order).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(hit["value"] >= rule.least, F.array(made)).otherwise(F.array().cast(f"array<{span}>"))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).cast(f"array<{span}>").alias("spans"))

    found = F.aggregate(hits, start, add)["spans"]
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of each document: doc_id and ``spans``, an array of structs of start, place (of
    the rule among ``rules``), kind and end, by start and then by place.

    A null text is empty. Rows that repeat a doc_id, or have none, are each searched and returned."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if queries:
        trigrams = sorted({t for q in queries.values() for branch in q for t in branch})
        found = stored(candidates(trigram_index(texts, trigrams), queries), "secret-candidates")
        texts = texts.withColumn("block", F.bitmap_bucket_number(F.coalesce("doc_id", F.lit(0)))).join(found, "block", "left")
    bit = F.bitmap_bit_position(F.coalesce("doc_id", F.lit(0)))

    def candidate(kind: str) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("found")[kind], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))

    parts = []
    for place, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, place)
        parts.append(F.when(candidate(rule.kind), spans) if rule.kind in queries else spans)
    return texts.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*parts)))).alias("spans"))
