"""Personal data in texts: exact patterns, widened by boosted trees on candidate spans.

Four kinds are known: email addresses, IP addresses, payment card numbers and phone
numbers.  Matches of the exact patterns that pass their checks are always reported.

For each kind generators also propose wider spans, which may overlap each other and the
exact matches: ``name [at] host``, numbers with other separators, phone numbers without a
country code.  Each candidate is described by yes-or-no features of its form and of the
text around it, packed into the bits of one number.

Boosted trees for each kind decide about the candidates that overlap no exact match.  They
are fitted on such candidates in a file of labelled lines that comes with this package, so
they learn the wider forms and what only looks like them.  Scores are calibrated by kind: a
candidate is accepted only above the score from which candidates in held-out lines were
right ``min_precision`` of the time.  Of accepted candidates that overlap, the one furthest
above its threshold stays.

Texts are searched in pieces of a few thousand characters.  They end where no match can
reach across: after a line, a comma and space, or a space between a word and a letter.  So
the time grows with the length of a text, not its square, unless it is one long row of
numbers without any of these.

The fitted trees go into the query as a plain expression.  No Python runs on executors.

Defined results: a null text is empty; positions are code points, ends exclusive; repeated
rows each get their own result; columns named like a result are replaced.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.llm.columns import fresh
from careline.sources.files import new_run_dir, store_table

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats match the same text as greedy ones here and never backtrack, so long
# runs of digits or letters take linear time.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"[^\s@<>()\[\],;:.]{1,63}+"
#: Generators of each kind, without capturing groups.  They are tried at every position.
WIDE = {
    "email": [r"(?<![^\s<>(),;:])[^\s@<>()\[\],;:]{1,64}+\x20?(?:@|\[at\]|\(at\))\x20?"
              + _PART + r"(?:(?:\.|\x20?(?:\[dot\]|\(dot\))\x20?)" + _PART + "){0,8}+"],
    "ip": [r"(?<![0-9])[0-9]{1,3}+(?:(?:[.:,]|\[\.\])[0-9]{1,3}+){3}+"],
    # Any groups; a single group; blocks as printed on cards.  The last two part neighbouring cards.
    "card": [r"(?<![0-9])[0-9]{4}+(?:[\x20./-]{0,2}+[0-9]{2,6}+){2,4}+", r"(?<![0-9])[0-9]{12,19}+",
             r"(?<![0-9])[0-9]{4}(?:(?:[\x20./-]{0,2}[0-9]{4}){3}|[\x20./-]{0,2}[0-9]{6}[\x20./-]{0,2}[0-9]{5})(?![0-9])"],
    "phone": [r"(?<![0-9])(?<![0-9][)./-])(?:\((?=[0-9]{1,5}\))|(?![0-9]{1,5}\))[0-9])(?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])"],
}
LABELLED_LINES = Path(__file__).with_name("labelled_personal_data.txt")
_LABEL = re.compile(r"\{(" + "|".join(KINDS) + r"):(.*?)\}")

ROUNDS, LEARNING_RATE = 20, 0.4
MIN_PRECISION = 0.95
#: Held-out candidates that a threshold has to rest on.
MIN_SUPPORT = 30

#: A piece of a text, and how many characters before a candidate its features look at.
PIECE = r"[\s\S]{4000}[\s\S]*?(?:\n|,\x20|[\p{L}0-9]\x20(?=\p{L}))|[\s\S]+"
CONTEXT = 15

SPANS = "array<struct<start:int,kind:int,end:int>>"
CANDIDATES = "array<struct<start:int,kind:int,end:int,bits:int>>"
_PIECES = f"array<struct<exact:{SPANS},open:{CANDIDATES},size:int>>"
_FOUND = "array<struct<start:int,end:int,match:string>>"


def located(text: Column, pattern: str, overlapping: bool = False) -> Column:
    """All matches of a pattern, left to right, with their positions.

    The text between matches is what splitting at the same pattern leaves.  To find
    overlapping matches, one at each position, the pattern only looks ahead and takes a
    single character.
    """
    if overlapping:
        pattern = rf"(?=({pattern}))[\s\S]"
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(overlapping)))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match")))
        at = start + 1 if overlapping else end
        return F.struct(at.alias("at"), F.when(piece["match"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], found)).cast(_FOUND).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda s: s["found"])) \
        .otherwise(F.array().cast(_FOUND))


def _luhn(match: Column) -> Column:
    digits = F.reverse(F.filter(F.split(match, ""), lambda c: c.rlike("[0-9]")))
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda s, x: s + x) % 10 == 0


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def passes(kind: str, match: Column) -> Column:
    """The check that an exact match of a kind must pass."""
    if kind == "ip":
        small = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.when(_digits(match).between(12, 19), _luhn(match)).otherwise(False)
    if kind == "phone":
        return _digits(match).between(9, 15)
    return F.lit(True)


def exact_spans(text: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    good = F.filter(located(text, EXACT[kind]), lambda m: passes(kind, m["match"]))
    return F.transform(good, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"]))


def _checked(kind: str, match: Column) -> Column:
    """Whether a candidate's content is sound: a card's check digit, an address's range, a written-out ``at``."""
    if kind == "card":
        return _luhn(match)
    if kind == "ip":
        return F.forall(F.split(match, "[^0-9]+"), lambda p: p.cast("int") <= 255)
    return match.rlike(r"[\[(]at[\])]")


def features(kind: str, match: Column, digits: Column, before: Column, after: Column) -> list[Column]:
    """Yes-or-no features of a candidate; the order gives the bits."""
    return [
        _checked(kind, match), *[digits >= n for n in (8, 9, 10, 11, 12, 16, 20)],
        *[match.contains(c) for c in ".- (@[,"],
        match.rlike(r"(\.|dot[\])]\x20?)[A-Za-z]{2,10}$"), match.rlike(r"^\(?0"),
        # Dates and rows of years; the usual groups of phone and card numbers; thousands.
        match.rlike(r"^[0-9]{4}[^0-9][0-9]{2}[^0-9]|^[0-9]{1,2}[^0-9][0-9]{1,2}[^0-9][12][0-9]{3}|^[12][0-9]{3}([^0-9]+[12][0-9]{3})+$"),
        match.rlike(r"^\(?[0-9]{3}\)?[^0-9]{1,2}[0-9]{3}[^0-9][0-9]{4}$|^[0-9]{15,16}$"
                    r"|^[0-9]{4}([^0-9]{1,2})([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$"),
        match.rlike(r"^[0-9]{1,3}([.,\x20][0-9]{3})+$"),
        before.rlike(r"(?i)(phone|tel|call|fax|mobile)\W*$"), before.rlike(r"(?i)(mail|contact|write to)\W*$"),
        before.rlike(r"(?i)(card|visa|credit|pay)\w*\W*$"), before.rlike(r"(?i)\b(ip|server|host|address|from)\W*$"),
        before.rlike(r"(?i)\b(isbn|order|no|number|id|ref|invoice|serial|account|part)\W*$"),
        before.rlike(r"[\w.$#=/-]$"), before.rlike(r"\+$"), before.rlike(r"[0-9][^\w]{1,2}$"), after.rlike(r"^[\w%/]"), after.rlike(r"^[.,-][0-9]"),
    ]


def candidates(text: Column, kind: str, lead: Column) -> Column:
    """Wide spans of a kind, each with its feature bits; ``lead`` is what stands before the text."""
    def facts(m: Column) -> Column:
        near = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        return F.struct(m["start"], m["end"], m["match"], _digits(m["match"]).alias("digits"),
                        F.right(F.concat(lead, near), F.lit(CONTEXT)).alias("before"), F.substring(text, m["end"] + 1, F.lit(2)).alias("after"))

    def described(m: Column) -> Column:
        found = features(kind, m["match"], m["digits"], m["before"], m["after"])
        bits = [F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(found)]
        return F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"], sum(bits[1:], bits[0]).alias("bits"))

    found = [located(text, pattern, overlapping=True) for pattern in WIDE[kind]]
    return F.transform(F.transform(F.array_distinct(F.concat(*found)), facts), described)


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


@dataclass
class Trees:
    """Boosted trees of depth two: each tests one bit, then another on either side."""

    trees: list[tuple[int, tuple[int, float, float], tuple[int, float, float]]]
    bias: float
    threshold: float = math.inf

    def score(self, bits: int) -> float:
        total = self.bias
        for root, no, yes in self.trees:
            bit, low, high = yes if bits >> root & 1 else no
            total += high if bits >> bit & 1 else low
        return total

    def expression(self, bits: Column) -> Column:
        has = lambda bit: bits.bitwiseAND(F.lit(1 << bit)) != 0
        leaf = lambda side: F.when(has(side[0]), side[2]).otherwise(side[1])
        return sum((F.when(has(root), leaf(yes)).otherwise(leaf(no)) for root, no, yes in self.trees), F.lit(self.bias))


def fit_trees(counts: list[tuple[int, float, float]], width: int, rounds: int = ROUNDS) -> Trees:
    """Boosted trees for the log-odds, from how often each bit pattern was right and wrong."""
    right, wrong = sum(c[1] for c in counts), sum(c[2] for c in counts)
    model = Trees([], math.log((right + 1) / (wrong + 1)))

    def best_split(rows: list) -> tuple[float, tuple[int, float, float]]:
        best = (-1.0, (0, 0.0, 0.0))
        for bit in range(width):
            sums = [[0.0, 0.0], [0.0, 0.0]]
            for bits, gradient, weight in rows:
                side = sums[bits >> bit & 1]
                side[0] += gradient
                side[1] += weight
            gain = sum(g * g / (w + 1) for g, w in sums)
            if gain > best[0]:
                best = (gain, (bit, *(LEARNING_RATE * g / (w + 1) for g, w in sums)))
        return best

    for _ in range(rounds):
        rows = []
        for bits, good, bad in counts:
            p = 1 / (1 + math.exp(-model.score(bits)))
            rows.append((bits, good - (good + bad) * p, (good + bad) * p * (1 - p)))
        options = []
        for root in range(width):
            no, yes = (best_split([r for r in rows if r[0] >> root & 1 == side]) for side in (0, 1))
            options.append((no[0] + yes[0], root, no[1], yes[1]))
        _, *tree = max(options)
        model.trees.append(tuple(tree))
    return model


def calibrate(model: Trees, counts: list[tuple[int, float, float]], min_precision: float) -> Trees:
    """Set the lowest threshold from which enough held-out candidates were right.

    It lies half way to the next lower score, and never where a candidate is more likely wrong.
    """
    right = total = 0.0
    by_score: dict[float, list[float]] = {}
    for bits, good, bad in counts:
        group = by_score.setdefault(round(model.score(bits), 6), [0.0, 0.0])
        group[0] += good
        group[1] += good + bad
    scores = sorted(by_score, reverse=True)
    for score, lower in zip(scores, [*scores[1:], -math.inf]):
        right, total = right + by_score[score][0], total + by_score[score][1]
        if score > 0 and total >= MIN_SUPPORT and right >= min_precision * total:
            model.threshold = max(0.0, (score + lower) / 2)
    return model


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with what was ``found`` in each piece of a text, from one pass over the texts.

    A piece has its exact spans, the open candidates, which overlap none of them, and its
    size.  Positions count from the start of the piece.
    """
    docs = docs.drop("found")
    pieces = fresh(docs, "_pieces")

    def search(piece: Column, n: Column) -> Column:
        lead = F.when(n > 0, F.right(F.get(pieces, n - 1), F.lit(CONTEXT))).otherwise("")
        exact = F.array_sort(F.concat(*[exact_spans(piece, k) for k in KINDS]))
        wide = F.array_sort(F.concat(*[candidates(piece, k, lead) for k in KINDS]))
        return F.struct(exact.alias("exact"), wide.alias("open"), F.length(piece).alias("size"))

    is_open = lambda p: F.filter(p["open"], lambda c: ~_overlaps(p["exact"], c))
    found = F.transform(F.transform(pieces, search), lambda p: F.struct(p["exact"], is_open(p).alias("open"), p["size"]))
    some = F.col(text).rlike(r"[0-9@]|[(\[]at[)\]]")
    return docs.withColumn(pieces, F.when(some, _pieces(F.col(text))).otherwise(F.array())) \
        .withColumn("found", found.cast(_PIECES)).drop(pieces)


def labelled_lines(text: str) -> list[tuple[str, set[tuple[int, int, int]]]]:
    """Each line without its marks, and the spans (start, kind, end) marked like ``{email:a [at] b.org}``."""
    out = []
    for line in text.splitlines():
        if line.startswith("#"):
            continue
        plain, spans, at = "", set(), 0
        for m in _LABEL.finditer(line):
            plain += line[at:m.start()]
            spans.add((len(plain), KINDS.index(m[1]), len(plain) + len(m[2])))
            plain, at = plain + m[2], m.end()
        out.append((plain + line[at:], spans))
    return out


def fit(spark: SparkSession, min_precision: float = MIN_PRECISION) -> list[Trees]:
    """Trees for each kind, fitted on the labelled lines; every third line only calibrates."""
    lines = labelled_lines(LABELLED_LINES.read_text(encoding="utf-8"))
    docs = spark.range(1).select(F.posexplode(F.split(F.lit("\n".join(x for x, _ in lines)), "\n")).alias("line", "text"))
    counts: dict[tuple[int, bool], dict[int, list[float]]] = {}
    for row in propose(docs).select("line", F.flatten("found.open").alias("open")).collect():
        for c in row.open:
            right = (c.start, c.kind, c.end) in lines[row.line][1]
            counts.setdefault((c.kind, row.line % 3 == 0), {}).setdefault(c.bits, [0.0, 0.0])[not right] += 1
    part = lambda kind, held: [(bits, *n) for bits, n in sorted(counts.get((kind, held), {}).items())]
    width = len(features("email", F.lit(""), F.lit(0), F.lit(""), F.lit("")))
    return [calibrate(fit_trees(part(k, False), width), part(k, True), min_precision) for k in range(len(KINDS))]


def _chosen(piece: Column, model: list[Trees]) -> Column:
    """The exact spans of a piece and the open candidates that the trees accept, sorted."""
    def ranked(c: Column) -> Column:
        above = F.lit(-1.0)
        for kind, trees in enumerate(model):
            if not math.isinf(trees.threshold):
                above = F.when(c["kind"] == kind, trees.expression(c["bits"]) - trees.threshold).otherwise(above)
        return F.struct((-above).alias("below"), (c["start"] - c["end"]).alias("shorter"), c["start"], c["kind"], c["end"])

    def add(chosen: Column, c: Column) -> Column:
        return F.when(_overlaps(chosen, c), chosen).otherwise(
            F.concat(chosen, F.array(F.struct(c["start"], c["kind"], c["end"]))).cast(SPANS))

    accepted = F.array_sort(F.filter(F.transform(piece["open"], ranked), lambda c: c["below"] <= 0))
    added = F.aggregate(accepted, F.array().cast(SPANS), add)
    return F.array_sort(F.array_distinct(F.concat(piece["exact"], added)))


def choose(proposed: DataFrame, model: list[Trees]) -> DataFrame:
    """Replace ``found`` by ``exact_spans`` and ``spans``, which also has the candidates that the trees accept.

    Spans hold start, kind (its place in ``KINDS``) and end, and are sorted in this order.
    """
    begins = F.aggregate("found", F.array(F.lit(0)), lambda at, p: F.concat(at, F.array(F.element_at(at, -1) + p["size"])))
    begin = fresh(proposed, "_begin")

    def whole(spans) -> Column:
        moved = lambda p, n: F.transform(spans(p), lambda s: F.struct(
            (s["start"] + F.get(begin, n)).alias("start"), s["kind"], (s["end"] + F.get(begin, n)).alias("end")))
        return F.flatten(F.transform("found", moved)).cast(SPANS)

    return proposed.withColumn(begin, begins).withColumns({
        "exact_spans": whole(lambda p: p["exact"]), "spans": whole(lambda p: _chosen(p, model))}).drop(begin, "found")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: list[Trees] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, like ``[email]``.

    Documents are stored with their candidates first, so that each text is searched once.
    """
    columns = docs.columns
    others = F.struct(F.lit(0).alias(fresh(docs, "_")), *[F.col(f"`{c}`") for c in columns if c != text])
    packed = docs.select(others.alias("row"), F.col(text).alias("text"))
    proposed = store_table(propose(packed), new_run_dir(docs.sparkSession, "personal_data_candidates"))
    model = model or fit(docs.sparkSession)
    name = lambda s: F.element_at(F.array(*[F.lit(f"[{k}]") for k in KINDS]), s["kind"] + 1)

    def cleaned(piece: Column, found: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            gap = F.substring(piece, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            mark = F.when(s["start"] >= state["at"], name(s)).otherwise("")
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["text"], gap, mark).alias("text"))

        rest = lambda s: F.concat(s["text"], F.substring(piece, s["at"] + 1, F.length(piece)))
        return F.aggregate(_chosen(found, model), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)

    some = F.exists("found", lambda p: (F.size(p["exact"]) > 0) | (F.size(p["open"]) > 0))
    clean = F.when(some, F.array_join(F.zip_with(_pieces(F.col("text")), "found", cleaned), "")).otherwise(F.col("text"))
    return proposed.select(*[clean.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns])
