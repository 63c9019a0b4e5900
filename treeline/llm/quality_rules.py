"""Text quality by weak supervision: rules vote or abstain, and the votes are weighed.

Each rule looks at one measure of a text and votes "good", "bad" or abstains.  No
labels are needed: expectation-maximisation finds how often each rule gives each
vote on good and on bad texts, from how the votes agree over the whole corpus.  A
text's posterior probability of being good then decides, instead of requiring that
every rule passes.

Everything is a column expression or an aggregation.  The expectation-maximisation
works on the counts of distinct vote patterns, at most 3 to the power of the number
of rules however large the corpus.

Defined results: a null text counts as an empty one and is rejected by the length
rule; rows are judged one by one, so repeated rows get the same verdict and other
columns are never looked at; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.plans.sizing import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
EM_ROUNDS = 25
# Bits of a sort key that hold a window's position: texts of up to 16 million words.
POSITION_MASK = (1 << 24) - 1
# Common function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it was with "
    "le la les de des et un une est que dans "
    "der die das und den von zu mit ist nicht ein "
    "el los las en y que por con para una del"
).split()


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, good where ``good`` holds, and abstains elsewhere."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: m[part] / F.greatest(m[whole], F.lit(1))


def _above(measure: Callable[[Column], Column], good: float, bad: float, name: str) -> Rule:
    return Rule(name, lambda m: measure(m) >= bad, lambda m: measure(m) <= good)


def _below(measure: Callable[[Column], Column], good: float, bad: float, name: str) -> Rule:
    return Rule(name, lambda m: measure(m) <= bad, lambda m: measure(m) >= good)


RULES = (
    _above(_share("n_symbols", "n_words"), 0.02, 0.2, "symbols"),
    _above(_share("n_repeat_words", "n_words"), 0.1, 0.3, "repeated words"),
    _above(_share("n_dup_lines", "n_lines"), 0.1, 0.3, "repeated lines"),
    _above(_share("n_capitals", "word_chars"), 0.15, 0.5, "capitals"),
    _below(lambda m: m["n_function_words"], 4, 1, "different function words"),
    _below(_share("n_letters", "word_chars"), 0.9, 0.75, "letters"),
    Rule(
        "word length",
        lambda m: ~(m["word_chars"] / F.greatest(m["n_words"], F.lit(1))).between(2.5, 15),
        lambda m: (m["word_chars"] / F.greatest(m["n_words"], F.lit(1))).between(3, 10),
    ),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice in the text.

    Sorting plain longs (the upper hash bits over the window's position) finds the few
    windows that may repeat; only those are sorted again by their whole hash.
    """
    key = lambda first, at: F.xxhash64(first, F.get(words, at + 1), F.get(words, at + 2))
    packed = F.transform(
        words, lambda w, i: key(w, i).bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(i.cast("long"))
    )

    def beside_equal(ordered: Column, equal: Callable[[Column, Column], Column]) -> Column:
        """The elements of a sorted array that have an equal neighbour."""
        later = F.filter(
            F.sequence(F.lit(1), F.size(ordered) - 1),
            lambda i: equal(F.get(ordered, i), F.get(ordered, i - 1)),
        )
        at = F.array_distinct(F.flatten(F.transform(later, lambda i: F.array(i - 1, i))))
        return F.when(F.size(ordered) > 1, F.transform(at, lambda i: F.get(ordered, i))).otherwise(
            F.slice(ordered, 1, 0)
        )

    upper = lambda a, b: a.bitwiseXOR(b).between(0, POSITION_MASK)
    maybe = _let(F.sort_array(packed), lambda s: beside_equal(s, upper))

    def keyed(x: Column) -> Column:
        at = x.bitwiseAND(F.lit(POSITION_MASK)).cast("int")
        return F.struct(key(F.get(words, at), at).alias("key"), at.alias("at"))

    repeated = _let(
        F.sort_array(F.transform(maybe, keyed)),
        lambda s: beside_equal(s, lambda a, b: a["key"] == b["key"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["words"] + F.least(F.lit(3), i - s["last"])).alias("words"), i.alias("last")),
    )["words"]
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(covered)


def measures(text: Column) -> Column:
    """The counts that the rules look at, as one struct of longs."""

    def of_text(t: Column) -> Column:
        only = lambda chars: F.length(F.regexp_replace(t, f"[^{chars}]+", ""))
        words = F.array_remove(F.split(t, WORD_GAP), "")
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        function_words = F.array(*[F.lit(w) for w in FUNCTION_WORDS])
        of_words = lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(w, function_words)).cast("long").alias("n_function_words"),
        )
        of_lines = lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )
        return F.struct(
            _let(words, of_words).alias("words"),
            _let(lines, of_lines).alias("lines"),
            only(r"#*$%&|<>").cast("long").alias("n_symbols"),
            only(r"\p{Lu}").cast("long").alias("n_capitals"),
            only(r"\p{L}").cast("long").alias("n_letters"),
        )

    def flat(m: Column) -> Column:
        return F.struct(
            *[m["words"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_function_words")],
            *[m["lines"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
            *[m[c].alias(c) for c in ("n_symbols", "n_capitals", "n_letters")],
        )

    return _let(_let(F.coalesce(text, F.lit("")), of_text), flat)


def base_failed(m: Column) -> Column:
    """Too few words, or mostly repeated ones: rejected whatever the votes say."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def vote(rule: Rule, m: Column) -> Column:
    """0 for bad, 2 for good, 1 for an abstention."""
    return F.when(rule.bad(m), F.lit(0)).when(rule.good(m), F.lit(2)).otherwise(F.lit(1))


@dataclass(frozen=True)
class VoteModel:
    """How likely each vote of each rule is on good and on bad texts."""

    good_share: float
    on_good: tuple[tuple[float, float, float], ...]
    on_bad: tuple[tuple[float, float, float], ...]

    def weights(self) -> list[tuple[float, ...]]:
        """For each rule, what each vote adds to the log-odds of a good text."""
        return [
            tuple(math.log(g / b) for g, b in zip(good, bad, strict=True))
            for good, bad in zip(self.on_good, self.on_bad, strict=True)
        ]

    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, m: Column) -> Column:
        """Probability that a text with measures ``m`` is good."""
        odds = F.lit(self.prior())
        for rule, (bad, abstains, good) in zip(RULES, self.weights(), strict=True):
            cast = vote(rule, m)
            odds = odds + F.when(cast == 0, bad).when(cast == 1, abstains).otherwise(good)
        return 1 / (1 + F.exp(-odds))

    def keeps(self, m: Column) -> Column:
        """The verdict on a text with measures ``m``."""
        return ~base_failed(m) & (self.posterior(m) >= 0.5)


def fit(measured: DataFrame, column: str = "measures") -> VoteModel:
    """Estimate the vote model from the measures of all texts.

    Texts that the length or repetition rule rejects anyway do not take part.  Spark
    counts the distinct vote patterns; there are at most 3 to the power of the number
    of rules, so the rounds run on those counts directly.
    """
    m = F.col(column)
    names = [f"vote_{i}" for i in range(len(RULES))]
    patterns = [
        (row["n"], [row[v] for v in names])
        for row in measured.filter(~base_failed(m))
        .select(*[vote(r, m).alias(v) for r, v in zip(RULES, names, strict=True)])
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    ]
    model = VoteModel(0.8, ((0.05, 0.15, 0.8),) * len(RULES), ((0.4, 0.2, 0.4),) * len(RULES))
    for _ in range(EM_ROUNDS if patterns else 0):
        weights = model.weights()
        good = [[0.5] * 3 for _ in RULES]
        bad = [[0.5] * 3 for _ in RULES]
        n_good = n_bad = 1.0
        for n, votes in patterns:
            odds = model.prior() + sum(w[v] for w, v in zip(weights, votes, strict=True))
            share = n / (1 + math.exp(-odds))
            n_good, n_bad = n_good + share, n_bad + n - share
            for i, v in enumerate(votes):
                good[i][v] += share
                bad[i][v] += n - share
        rates = lambda counts: tuple(tuple(x / sum(c) for x in c) for c in counts)
        model = VoteModel(n_good / (n_good + n_bad), rates(good), rates(bad))
    return model


def judge(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its measures, whether the base rules reject it, its
    posterior quality probability and the verdict."""
    measured = materialize(
        documents.select(F.col(id_column).alias("doc_id"), measures(F.col(text_column)).alias("measures"))
    )
    model = fit(measured)
    m = F.col("measures")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        "doc_id",
        *[m[c].alias(c) for c in counts],
        base_failed(m).alias("base_failed"),
        model.keeps(m).alias("kept"),
        model.posterior(m).alias("quality"),
    )


def keep_good(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that the verdict keeps, with all their columns."""
    measured = materialize(documents.select(measures(F.col(text_column)).alias("measures")))
    model = fit(measured)
    return documents.filter(_let(measures(F.col(text_column)), model.keeps))
