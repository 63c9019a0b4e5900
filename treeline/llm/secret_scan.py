"""Find credentials in texts: by how they are written, and by how random they look.

Three patterns find the usual forms: values assigned to names like ``password``, access keys,
and long hexadecimal numbers.  Any other long run of token characters is a candidate if it
has both letters and digits, as encoded bytes nearly always do and words do not.  The
narrowest alphabet that holds it is taken as its encoding, and three tests ask whether its
characters could be drawn from that alphabet at random: a chi-squared test of equal
frequencies, a runs test on the alphabet's halves, and a test of serial correlation.  The
least p-value of the three, corrected for their number, is the candidate's randomness.

Short words pass such tests by chance, long ones hardly ever.  So each candidate has decoys,
stretches of the ordinary text around it that are as long, which take the same tests.  They
tell how many ordinary tokens of a length to expect above any randomness.  For each class of lengths,
candidates are reported from the randomness on at which that is at most 5% of those that
pass.  This keeps false reports in check at any length, without labels.

Everything is a column expression or an aggregation; the randomness classes are counted over
the whole corpus, in a table of bounded size.

Defined results: null texts count as empty and hold nothing; positions are code points;
rows are scanned one by one, so repeated rows give the same spans and other columns are ignored;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.plans.sizing import materialize

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12
# With the least lengths inside, as these runs cannot start later within a shorter one.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_NUMBER = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

# Alphabets of encodings in order of width; '+/' and '-_' stand for the same two values.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_lowercase,
    ascii_uppercase,
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase + digits + "+/",
)
TESTS = 3
FALSE_SHARE = 0.05
# Enough decoys for a single random token to stand out among them.
DECOYS = 25
# What is left out of a decoy: spaces and the punctuation of ordinary text.
BETWEEN_WORDS = " \t\r\n.,;:!?'\"()"
# Randomness is binned by its negative logarithm, in these steps up to a highest bin.
BINS_PER_DECADE = 4
LAST_BIN = 24
TOTALS_BLOCK = 512


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _totals_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Appending to an array copies it, so totals are built in blocks: of the blocks' sums, and within each.
    """

    def short(values: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
        add = lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.concat(s["before"], F.array(s["sum"])).alias("before"))
        return F.aggregate(values, start, add, lambda s: s["before"])

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(TOTALS_BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(numbers, at, TOTALS_BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda s, x: s + x)
    return _let(
        blocks,
        lambda b: F.flatten(
            F.zip_with(b, short(F.transform(b, total)), lambda block, s: F.transform(short(block), lambda x: x + s))
        ),
    )


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of each match, from the lengths of the matches and of the gaps between them."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        steps = lambda g: F.transform(found, lambda m, i: (F.get(g, i) + F.length(m)).cast("long"))
        ends = lambda g: _let(steps(g), lambda s: F.zip_with(_totals_before(s), s, lambda before, step: before + step))
        spans = _let(gaps, ends)
        return F.zip_with(
            spans, found, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("value"))
        )

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(placed(m)))


def _normal_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, by a logistic curve that is within 0.0002 of it."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _two_sided(z: Column) -> Column:
    return 2 * _normal_tail(F.least(F.abs(z), F.lit(30.0)))


def _equal_frequencies(values: Column, n: Column, width: Column) -> Column:
    """Chi-squared test that all values of the alphabet are equally likely."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("squares"))

    def add(s: Column, x: Column) -> Column:
        run = F.when(s["last"] == x, s["run"] + 1).otherwise(F.lit(1).cast("long"))
        # The squares of the counts: the n-th equal value adds 2n - 1.
        return F.struct(x.alias("last"), run.alias("run"), (s["squares"] + 2 * run - 1).alias("squares"))

    squares = F.aggregate(F.sort_array(values), start, add, lambda s: s["squares"])
    free = width - 1
    spread = 2 / (9 * free)
    statistic = F.greatest(width * squares / n - n, F.lit(0.0))
    return _normal_tail(F.least((F.pow(statistic / free, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread), F.lit(30.0)))


def _runs(values: Column, n: Column, width: Column) -> Column:
    """Runs test: values of the alphabet's lower and upper half take turns as chance has it."""
    upper = lambda i: F.get(values, i) * 2 >= width
    high = F.size(F.filter(values, lambda v: v * 2 >= width))
    changes = F.size(F.filter(F.sequence(F.lit(1), n - 1), lambda i: upper(i) != upper(i - 1)))
    mean = 2 * high * (n - high) / n
    variance = mean * (mean - 1) / (n - 1)
    return F.when(variance > 0, _two_sided((changes - mean) / F.sqrt(variance))).otherwise(F.lit(0.0))


def _correlation(values: Column, n: Column) -> Column:
    """Serial correlation: a value tells nothing about the next one."""
    total = F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)

    def test(mean: Column) -> Column:
        off = lambda i: F.get(values, i) - mean
        squares = F.aggregate(values, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean))
        products = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0), lambda s, i: s + off(i) * off(i - 1))
        return _let(squares, lambda q: F.when(q > 0, _two_sided((products / q + 1 / n) * F.sqrt(n))).otherwise(F.lit(0.0)))

    return _let(total / n, test)


def randomness(token: Column) -> Column:
    """From 0 to 1, how well the token's characters fit random draws from the narrowest alphabet that holds them."""
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_", "+/")
    alphabet = F.coalesce(*[F.when(plain.rlike(f"^[{a}]*\\z"), F.lit(a)) for a in ALPHABETS])

    def values(t: Column) -> Column:
        place = lambda c: F.call_function("instr", t["alphabet"], c) - 1
        of_token = F.transform(F.split(t["plain"], ""), place)
        return F.struct(of_token.alias("all"), F.length(t["plain"]).alias("n"), F.length(t["alphabet"]).alias("width"))

    def tested(v: Column) -> Column:
        tests = _equal_frequencies(v["all"], v["n"], v["width"]), _runs(v["all"], v["n"], v["width"]), _correlation(v["all"], v["n"])
        return F.least(F.lit(1.0), TESTS * F.least(*tests))

    return _let(_let(F.struct(plain.alias("plain"), alphabet.alias("alphabet")), values), tested)


def _graded(token: Column) -> list[Column]:
    """The token's class of lengths, two to a doubling, and its bin of randomness, 0 for the most random."""
    decades = -F.log10(F.greatest(randomness(token), F.lit(1e-9)))
    return [
        F.floor(2 * F.log2(F.length(token))).cast("int").alias("size"),
        F.least(F.floor(BINS_PER_DECADE * decades), F.lit(LAST_BIN)).cast("int").alias("bin"),
    ]


def _candidates(text: Column) -> Column:
    """Long tokens that no pattern covers, graded, and the grades of their decoys."""
    # An assignment is matched as a whole, so that its value is no candidate.
    pattern = f"{ASSIGNED}|(?-i:{TOKEN})"
    known = rf"^(?:{ASSIGNED})|{ACCESS_KEY}|{HEX_NUMBER}"

    def decoys(token: Column, at: Column, ordinary: Column) -> Column:
        """Stretches of the token's length, each token's beginning at a letter of its own."""
        n = F.length(token)
        starts = F.transform(F.sequence(F.lit(0), F.lit(DECOYS - 1)), lambda i: i * n + at + 1)
        whole = F.filter(starts, lambda s: s + n <= F.length(ordinary) + 1)
        grades = F.transform(whole, lambda s: F.struct(*_graded(F.substring(ordinary, s, n))))
        # Text in another script has no encoding and is no decoy.
        return F.filter(grades, lambda g: g["bin"].isNotNull())

    def graded(tokens: Column, ordinary: Column) -> Column:
        grade = lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), *_graded(t["value"]))
        return F.struct(
            F.transform(tokens, grade).alias("tokens"),
            F.flatten(F.transform(tokens, lambda t, i: decoys(t["value"], i, ordinary))).alias("decoys"),
        )

    mixed = lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(known)
    tokens = F.filter(_matches(text, pattern), lambda t: mixed(t["value"]))
    ordinary = F.translate(F.regexp_replace(text, TOKEN, ""), BETWEEN_WORDS, "")
    # Most texts have no such token at all, which a single search tells.
    any_token = F.exists(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), mixed)
    return F.when(any_token, _let(tokens, lambda t: _let(ordinary, lambda o: graded(t, o))))


def _of_kind(kind: str, spans: Column) -> Column:
    """Spans as (start, place of the kind, end), in which order they are listed."""
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"))
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans in order, with commas between them."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def least_random_bins(scanned: DataFrame) -> dict[int, int]:
    """For each class of lengths, the last bin up to which few ordinary tokens are expected among those that pass."""
    graded = lambda column: scanned.select(F.explode(f"random.{column}").alias("t")).select(
        "t.size", "t.bin", F.lit(column).alias("column")
    )
    counts: dict[tuple[int, str], Counter] = defaultdict(Counter)
    for row in graded("tokens").union(graded("decoys")).groupBy("size", "bin", "column").count().collect():
        counts[row["size"], row["column"]][row["bin"]] = row["count"]
    last = {}
    for size in {size for size, _ in counts}:
        tokens, decoys = counts[size, "tokens"], counts[size, "decoys"]
        up_to = lambda counted, b: sum(n for x, n in counted.items() if x <= b)
        for b in range(LAST_BIN):
            # One decoy more than there are, so that few decoys prove little.
            expected = tokens.total() * (1 + up_to(decoys, b)) / (1 + decoys.total())
            if expected <= FALSE_SHARE * up_to(tokens, b):
                last[size] = b
    return last


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: spans found by each pattern, and all spans with those that look random.

    Columns: ``n_assign``, ``n_access``, ``n_hex``, ``patterns`` (the spans of these three) and
    ``spans`` (those and the random ones), both as ``kind:start:end`` with commas between them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    value = lambda match: F.regexp_extract(match["value"], ASSIGNED, 2)
    assigned = F.filter(_matches(text, ASSIGNED), lambda m: F.length(value(m)) >= MIN_ASSIGNED)
    scanned = materialize(
        documents.select(
            F.col(id_column).alias("doc_id"),
            _of_kind("assign", assigned).alias("assign"),
            _of_kind("access", _matches(text, ACCESS_KEY)).alias("access"),
            _of_kind("hex", _matches(text, HEX_NUMBER)).alias("hex"),
            _candidates(text).alias("random"),
        )
    )
    last = least_random_bins(scanned)
    passes = lambda t: F.coalesce(*[F.when(t["size"] == s, t["bin"] <= b) for s, b in sorted(last.items())], F.lit(False))
    random = _of_kind("random", F.filter("random.tokens", passes))
    patterns = F.concat("assign", "access", "hex")
    return scanned.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        _listed(patterns).alias("patterns"),
        _listed(F.concat(patterns, F.coalesce(random, F.slice(patterns, 1, 0)))).alias("spans"),
    )
