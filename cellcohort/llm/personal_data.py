"""Personal data in texts: strict formats plus candidates chosen by boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers;
these spans always count. Looser patterns propose further, overlapping candidates such
as phone numbers without a country code or cards with dots. Trees learn from the corpus
itself how candidates look, and what stands around them, where a strict find of their
kind covers them, compared with those that another kind covers or that break their
kind's rules. Each kind has a threshold calibrated for precision on counts that the
trees did not see; a kind without counterexamples adds nothing.

Everything is DataFrame functions: a pattern's matches and the texts between them
give each match's place in code points. Work grows with the number of matches, however
many a text holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.boosting import Tree, boost, total, total_column
from cellcohort.sources.staging import staged

KINDS = ("email", "ip", "card", "phone")

#: Strict formats. A match can only start at the end of the one before or where a run starts, so scans are linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser formats that propose candidates.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?(?:\(at\)|\[at\]) ?)[A-Za-z0-9-]{1,63}+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9.])",
    "card": r"(?<![0-9-])[0-9]{4}+[ .-]?[0-9]{4,6}+[ .-]?[0-9]{4,5}+(?:[ .-]?[0-9]{1,7}+)?+(?![0-9])",
    "phone": r"(?<![0-9.+-])(?:\([0-9]{2,5}+\)|[0-9]{2,5}+)[ ./-][0-9]{3,4}+[ ./-][0-9]{3,4}+(?![0-9.-])",
}
#: What every match of a kind holds, so that other texts are not scanned.
NEEDED = {"email": "@|\\((?:at|dot)\\)|\\[(?:at|dot)\\]", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ .-]?[0-9]", "phone": "[0-9]"}
#: Words before a span that announce personal data.
CUES = "mail|contact|phone|tel|call|fax|mobile|card|visa|ip|host|server|address"

FEATURES = ("kind", "digits", "others", "groups", "cue", "before", "after")
#: Numbers of an array that are walked along together.
BLOCK = 256
#: Share of accepted candidates that must be right for a threshold to hold.
PRECISION = 0.95


def follows_rules(kind: str, match: Column) -> Column:
    """Whether a strict match holds valid values."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda x: F.coalesce(F.regexp_replace(x, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"), F.lit(False)))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15)


def character_class(c: Column) -> Column:
    """0: nothing or white space, 1: punctuation, 2: a digit, 3: anything else."""
    return F.when(F.coalesce(c, F.lit("")).rlike(r"^\s?$"), 0).when(c.rlike("[0-9]"), 2).when(c.rlike("[!-/:-@\\[-`{-~]"), 1).otherwise(3)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, ``start`` combined with all numbers before it.

    Numbers are taken in blocks, as adding to an array copies it.
    """
    empty = F.array().cast("array<long>")

    def walk(own: Column, at: Column) -> Column:
        first = F.struct(at.cast("long").alias("at"), empty.alias("out"))
        return F.aggregate(own, first, lambda s, x: F.struct(combine(s["at"], x).cast("long").alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out")), lambda s: s["out"])

    def by_blocks(values: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, BLOCK))
        return let(cut, lambda blocks: F.flatten(F.zip_with(blocks, walk(F.transform(blocks, lambda b: F.aggregate(b, start.cast("long"), lambda x, y: combine(x, y))), start), walk)))

    return F.when(F.size(values) > 0, let(values, by_blocks)).otherwise(empty)


def matches(text: Column, kind: str, pattern: str, kept: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's matches for which ``kept`` holds: start, end and what the trees look at."""
    span = "struct<start:int,end:int,match:string,left:string,right:string>"
    length = lambda x: F.coalesce(F.length(x), F.lit(0)).cast("long")

    def spans(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        starts = F.zip_with(running(steps, F.lit(0), lambda a, b: a + b), gaps, lambda at, gap: at + length(gap))
        around = F.zip_with(gaps, F.slice(gaps, 2, F.size(gaps)), lambda gap, after: F.struct(F.right(gap, F.lit(16)).alias("left"), F.left(after, F.lit(1)).alias("right")))
        placed = F.zip_with(found, starts, lambda match, at: F.struct(at.cast("int").alias("start"), (at + length(match)).cast("int").alias("end"), match.alias("match")))
        whole = F.zip_with(placed, around, lambda x, y: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["match"].alias("match"), y["left"].alias("left"), y["right"].alias("right")))
        return F.filter(whole, lambda x: x["match"].isNotNull() & kept(x["match"]))

    walked = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(F.split(text, pattern), lambda gaps: spans(found, gaps)))
    return F.when(text.rlike(NEEDED[kind]), walked.cast(f"array<{span}>")).otherwise(F.array().cast(f"array<{span}>"))


def described(kind: str, spans: Column) -> Column:
    """Spans with their features: format (digits, other characters, groups of digits) and context.

    The number of digits alone makes a phone number valid, so it is no feature of phones.
    """

    def describe(x: Column) -> Column:
        digits = F.regexp_replace(x["match"], "[^0-9]", "")
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
            follows_rules(kind, x["match"]).alias("valid"),
            (F.lit(0) if kind == "phone" else F.least(F.length(digits), F.lit(20))).alias("digits"),
            F.least(F.length(x["match"]) - F.length(digits), F.lit(20)).alias("others"),
            F.least(F.size(F.split(x["match"], "[^0-9]+")), F.lit(8)).alias("groups"),
            F.lower(x["left"]).rlike(CUES).cast("int").alias("cue"),
            character_class(F.right(x["left"], F.lit(1))).alias("before"),
            character_class(x["right"]).alias("after"),
        )

    return F.transform(spans, describe)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``strict`` and ``spans``, arrays of kind, start and end.

    Starts and ends count code points, ends exclusive. Spans are ordered by start, then
    by kind as in :data:`KINDS`; ``spans`` holds the strict ones and the candidates that
    the trees accept where no strict one is. Null and empty texts have none, repeated rows each get theirs.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    strict = F.concat(*[described(k, matches(whole, k, STRICT[k], lambda m, k=k: follows_rules(k, m))) for k in KINDS])
    loose = F.concat(*[described(k, matches(whole, k, LOOSE[k], lambda m: F.lit(True))) for k in KINDS])
    found = rows.select("id", strict.alias("strict"), loose.alias("loose"))
    found = staged(found.select("id", "strict", with_cover(F.col("strict"), F.col("loose")).alias("loose")))

    trees, cuts = train_selector(found)
    chosen = F.filter("loose", lambda x: (x["cover"] < 0) & x["valid"] & selected(trees, cuts, x))
    return found.select(F.col("id").alias(key), places(F.col("strict")).alias("strict"), places(F.concat("strict", F.transform(chosen, lambda x: x.dropFields("cover")))).alias("spans"))


def with_cover(strict: Column, loose: Column) -> Column:
    """Candidates with ``cover``: the kind of a strict span that they overlap, or -1.

    In order of start, a span overlaps one before it that ends later than it starts, or
    one after it that starts before it ends.
    """
    kinds, far = len(KINDS), 1 << 40
    tell = lambda spans, sure: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(sure).alias("sure"), x.alias("span")))

    def covered(spans: Column) -> Column:
        ends = F.transform(spans, lambda x: F.when(x["sure"], x["span"]["end"].cast("long") * kinds + x["span"]["kind"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda x: F.when(x["sure"], x["start"].cast("long") * kinds + x["span"]["kind"]).otherwise(far))
        met = F.zip_with(running(ends, F.lit(0), F.greatest), F.reverse(running(starts, F.lit(far), F.least)), lambda a, b: F.struct(a.alias("before"), b.alias("after")))

        def cover(x: Column, y: Column) -> Column:
            kind = F.when(F.floor(y["before"] / kinds) > x["start"], y["before"] % kinds).when(F.floor(y["after"] / kinds) < x["span"]["end"], y["after"] % kinds)
            return F.struct(x["sure"].alias("sure"), x["span"].withField("cover", F.coalesce(kind, F.lit(-1)).cast("int")).alias("span"))

        return F.transform(F.filter(F.zip_with(spans, met, cover), lambda x: ~x["sure"]), lambda x: x["span"])

    return let(F.array_sort(F.concat(tell(strict, True), tell(loose, False))), covered)


def selected(trees: list[Tree], cuts: dict[int, float], candidate: Column) -> Column:
    """Whether a candidate's score reaches its kind's threshold."""
    score, cut = total_column(trees, lambda name: candidate[name]), F.lit(float("inf"))
    for kind, least in cuts.items():
        cut = F.when(candidate["kind"] == kind, least).otherwise(cut)
    return score >= cut


def places(spans: Column) -> Column:
    """Distinct spans in order of start, kind and end, as (kind, start, end)."""
    keys = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    last = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("kind"), F.lit(-1).alias("end"))
    new = lambda own: F.filter(F.zip_with(own, F.concat(F.array(last), own), lambda x, before: F.when(x != before, x)), lambda x: x.isNotNull())
    return F.transform(let(F.array_sort(keys), new), lambda x: F.struct(F.element_at(names, x["kind"] + 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def train_selector(found: DataFrame) -> tuple[list[Tree], dict[int, float]]:
    """Trees and each kind's threshold, from the counted features of all candidates.

    A candidate inside a strict find of its kind is an example. One that meets a strict
    find of another kind, or that breaks its kind's rules, is a counterexample. Half of
    the documents fit the trees, the other half set the thresholds; a kind without
    counterexamples or a precise enough threshold adds nothing. Only counts of feature
    combinations, whose number the features bound, reach the driver.
    """
    candidates = found.select((F.pmod(F.xxhash64("id"), F.lit(2)) == 0).alias("fits"), F.explode("loose").alias("x"))
    right = F.col("x.cover") == F.col("x.kind")
    wrong = ~right & ((F.col("x.cover") >= 0) | ~F.col("x.valid"))
    counted = candidates.groupBy("fits", *[F.col(f"x.{name}").alias(name) for name in FEATURES]).agg(
        F.count_if(right).alias("yes"), F.count_if(wrong).alias("no")
    )
    rows = sorted(((r["fits"], {name: r[name] for name in FEATURES}, r["yes"], r["no"]) for r in counted.where("yes + no > 0").collect()), key=str)
    trees = boost([x[1:] for x in rows if x[0]], FEATURES)
    cuts: dict[int, float] = {}
    for kind in range(len(KINDS)):
        yes = no = 0
        ranked = sorted(((total(trees, row), y, n) for fits, row, y, n in rows if not fits and row["kind"] == kind), reverse=True)
        if not any(n for _, _, n in ranked):
            continue
        for at, (score, y, n) in enumerate(ranked):
            yes, no = yes + y, no + n
            tied = at + 1 < len(ranked) and ranked[at + 1][0] == score
            if not tied and yes >= PRECISION * (yes + no) and yes:
                cuts[kind] = score
    return trees, cuts
