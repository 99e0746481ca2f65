"""Quality rules learned from labelled documents as an ordered decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It grows one
threshold at a time while that makes it more precise, is pruned on rows it did not grow from, and
then the rows it covers are set aside for the next rule. All counts come from Spark aggregations
over the labelled rows, and the finished list is one conditional expression, so applying it to the
corpus is a projection without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import GAP, column, free_name, staged

_GAPS = " \t\n\x0b\x0c\r"
_SYMBOLS = "[#*$%&|<>]+"

#: Labelled rows a list is learned from at most: those with the smallest hashes of their ids.
LABELLED_ROWS = 4000
#: What rules can test, as expressions over the statistics; each lies between 0 and 1.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Threshold:
    """``feature`` is at least (or below) ``value``."""

    feature: str
    at_least: bool
    value: float

    def column(self) -> Column:
        feature = F.expr(FEATURES[self.feature])
        return feature >= self.value if self.at_least else feature < self.value


Rule = tuple[Threshold, ...]

#: Texts that no rule needs to see: under 50 words, or over half of the words in repeated windows.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text statistics, all long; columns of ``docs`` with their names are replaced.

    Words are runs of other characters than spaces, tabs and line breaks. ``word_chars`` counts
    their code points, ``n_repeat_words`` the words that lie in a window of three words found at
    least twice, ``n_lines`` the lines that hold a word and ``n_dup_lines`` those among them that
    equal an earlier line. A null text has no words.
    """
    docs = docs.drop(*STATISTICS)
    own = list(map(column, docs.columns))
    words, hashes, top, spots, bare, lines = (free_name(docs.columns, x) for x in ("words", "hashes", "top", "spots", "bare", "lines"))
    c, body = F.col, F.coalesce(column(text), F.lit(""))
    rows = docs.withColumns({words: F.array_remove(F.split(body, GAP), ""), lines: F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(_GAPS)) != "")})
    rows = rows.withColumns({"n_words": F.size(words), bare: F.array_join(words, "")})
    window = lambda i: F.xxhash64(F.get(c(words), i), F.get(c(words), i + 1), F.get(c(words), i + 2))
    rows = rows.withColumn(hashes, F.when(c("n_words") >= 3, F.transform(F.sequence(F.lit(0), c("n_words") - 3), window)).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window are sorted: a hash keeps its upper bits, and those below ``top`` hold its place.
    rows = rows.withColumn(top, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.expr("shiftleft(1L, cast(ceil(log2(n_words + 1)) as int))")))
    rows = rows.withColumn(spots, F.when(c(top).isNotNull(), F.sort_array(F.transform(hashes, lambda x, i: x.bitwiseAND(-c(top)).bitwiseOR(i.cast("long"))))))
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(F.lit(0), c(top) - 1), F.lit(False))
    rows = rows.withColumn(spots, F.filter(spots, lambda x, i: same(x, F.get(c(spots), i - 1)) | same(x, F.get(c(spots), i + 1))))
    rows = rows.withColumn(spots, F.sort_array(F.transform(spots, lambda x: x.bitwiseAND(c(top) - 1))))
    covered = F.transform(spots, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(c(spots), i + 1) - x, F.lit(3))).cast("long"))
    fewer = lambda pattern: F.length(bare) - F.length(F.regexp_replace(bare, pattern, ""))
    found = {
        "n_words": c("n_words"),
        "word_chars": F.length(bare),
        "n_symbols": fewer(_SYMBOLS),
        "n_capitals": fewer(r"\p{Lu}+"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)),
    }
    # A generated row keeps later filters above it; pushed down, they would repeat all this for each word.
    return rows.select(*own, F.inline(F.array(F.struct(*[found[n].cast("long").alias(n) for n in STATISTICS]))))


def labelled_statistics(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int = LABELLED_ROWS) -> DataFrame:
    """Features of at most ``most`` labelled documents, without those that the base rules reject,
    with ``bad`` (label 0) and ``held``, true for the third of rows that rules are pruned on."""
    order = F.xxhash64(column(doc_id).cast("long"))
    chosen = labels.where(column(doc_id).isNotNull() & column(label).isNotNull()).orderBy(order, column(label)).limit(most)
    chosen = chosen.select(column(doc_id).cast("long").alias("key"), (column(label) == 0).alias("bad"))
    rows = docs.select(column(doc_id).cast("long").alias("key"), column(text).alias("text")).join(F.broadcast(chosen), "key")
    features = [F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()]
    return staged(with_statistics(rows).where(f"not ({BASE_FAILED})").select(*features, "bad", (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(3)) == 0).alias("held")), "labelled-statistics")


def _holds(rule: Rule) -> Column:
    """Whether a row of labelled statistics, which has the features as columns, meets a rule."""
    return reduce(lambda a, t: a & (F.col(t.feature) >= t.value if t.at_least else F.col(t.feature) < t.value), rule, F.lit(True))


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> list[tuple[Threshold, int, int]]:
    """Bad and good rows on either side of each cut, from one histogram for all features."""
    above = lambda f, at: F.size(F.filter(F.array(*map(F.lit, at)), lambda v: v <= F.col(f)))
    bins = F.array(*[F.struct(F.lit(f).alias("f"), above(f, at).alias("b")) for f, at in cuts.items()])
    found = rows.select("bad", F.inline(bins)).groupBy("f", "b").agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect()
    out = []
    for f, at in cuts.items():
        own = [r for r in found if r.f == f]
        for k, v in enumerate(at, 1):
            for up in (True, False):
                side = [r for r in own if (r.b >= k) == up]
                out.append((Threshold(f, up, v), sum(r.p for r in side), sum(r.n for r in side)))
    return out


def _grown(rows: DataFrame, cuts: dict[str, list[float]], longest: int, least: int) -> Rule:
    rule: Rule = ()
    p, n = rows.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    while n and p and len(rule) < longest:
        gain = lambda x: x[1] * (math.log2((x[1] + 1) / (x[1] + x[2] + 2)) - math.log2((p + 1) / (p + n + 2)))
        options = [x for x in _counts(rows.where(_holds(rule)), cuts) if x[1] >= least]
        best = max(options, key=gain, default=None)
        if best is None or gain(best) <= 0:
            break
        rule, p, n = (*rule, best[0]), best[1], best[2]
    return rule


def learn_rules(rows: DataFrame, most_rules: int = 8, longest: int = 3, least: int = 5, precision: float = 0.97) -> list[Rule]:
    """Rules for bad rows, in the order in which they apply.

    A rule must cover ``least`` bad rows, and at least ``precision`` of what it covers among all
    labelled rows must be bad, so that good documents stay. No labels, or labels of one kind only,
    give no rules.
    """
    points = [k / 200 for k in range(1, 200)]
    found = rows.agg(*[F.percentile_approx(f, points, 1000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(found[f] or ())) for f in FEATURES}
    cuts = {f: at for f, at in cuts.items() if at}
    rules: list[Rule] = []
    left = rows
    while cuts and len(rules) < most_rules:
        rule = _grown(left.where(~F.col("held")), cuts, longest, least)
        if not rule:
            break
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        tallies = [F.count_if(_holds(s) & (F.col("bad") == kind) & over) for s in starts for over in (F.col("held"), F.lit(True)) for kind in (True, False)]
        tally = left.agg(*tallies).first()
        worth = lambda k: (tally[4 * k] - tally[4 * k + 1]) / max(1, tally[4 * k] + tally[4 * k + 1])
        best = max(range(len(starts)), key=lambda k: (worth(k), k))
        p, n = tally[4 * best + 2], tally[4 * best + 3]
        if p < least or p < precision * (p + n):
            break
        rules.append(starts[best])
        left = left.where(~_holds(starts[best]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The list as one conditional: false where a rule covers the row, true where none does."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(reduce(lambda a, b: a & b, [t.column() for t in rule]), F.lit(False))
    return out.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``docs`` with their statistics, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under 50 words and for those with over half of their words
    in repeated windows. ``kept`` is false for these and for documents that a learned rule covers.
    Columns of ``docs`` with these names are replaced. Every row is judged; an empty table gives an
    empty result, and without labels only the base rules apply.
    """
    rules = learn_rules(labelled_statistics(docs, labels, doc_id, text, label))
    rows = with_statistics(docs.drop("base_failed", "kept"), text)
    rows = rows.withColumn("base_failed", F.expr(BASE_FAILED))
    return rows.withColumn("kept", ~F.col("base_failed") & verdict(rules))
