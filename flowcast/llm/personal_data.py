"""Personal data in texts: patterns propose spans, validators confirm them, nearby words adjust their score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_BLOCK = 256
CONTEXT_CHARS = 40
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Characters of an account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items())
OTHER_ACCOUNT = rf"(?!{'|'.join(ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"


# Scores: of a confirmed value, of one that would pass by chance more often, and what a context word nearby adds.
LIKELY, DOUBTFUL, CONTEXT_ADDS = 0.6, 0.3, 0.3
LEAST_SCORE = 0.5


class Kind(NamedTuple):
    """A kind of personal data: a cheap test of the text, the pattern, and the words that often stand before it.

    With ``head``, the pattern matches only so many characters and holds the
    whole value as its group 1, so a false start hides no value after it.
    Values that match ``doubtful`` need a context word to count.
    """

    name: str
    hint: str
    pattern: str
    context: str
    head: int = 0
    doubtful: str = ""


# A pattern starts only where the run of its first characters starts, or right
# after the match before it; possessive repetition keeps long runs linear.
KINDS = [
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail|contact|write|from|to:",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|address|host|server|login"),
    Kind("card", r"[0-9]", r"[0-9](?:[\x20-]?+[0-9])++", "card|visa|mastercard|amex|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax"),
    Kind(
        "iban", r"[A-Z]{2}[0-9]{2}",
        rf"(?<![A-Za-z0-9])(?=((?:{ACCOUNT}|{OTHER_ACCOUNT})(?![A-Za-z0-9])))[A-Z]{{2}}[0-9]{{2}}",
        "iban|account|bank|transfer", 4, rf"^(?!{'|'.join(ACCOUNT_LENGTHS.values())})",
    ),
]


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn checksum: from the right, every second digit counts double, less 9 above 9."""
    digits = F.transform(F.split(F.reverse(digits_of(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number passes: first four characters moved last, letters as 10 to 35, remainder 1 by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    codes = F.transform(F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), ""), lambda c: F.ascii(c))
    step = lambda a, c: F.when(c >= 65, (a * 100 + c - 55) % 97).when(c >= 48, (a * 10 + c - 48) % 97).otherwise(a)
    return F.aggregate(codes, F.lit(0), step) == 1


def confirmed(kind: str, value: Column) -> Column:
    """The validator of each kind; an e-mail address has none."""
    n_digits = F.length(digits_of(value))
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(n_digits.between(12, 19), passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return n_digits.between(9, 15)
    return passes_mod_97(value) if kind == "iban" else F.lit(True)


def sums_before(lengths: Column) -> Column:
    """For each number of an array the sum of those before it, by blocks, so that long arrays stay cheap."""

    def running(values: Column, start: Column) -> Column:
        grow = lambda a, x: F.struct((a["total"] + x).alias("total"), F.concat(a["sums"], F.array(a["total"])).alias("sums"))
        return F.aggregate(values, F.struct(start.cast("long").alias("total"), F.array().cast("array<long>").alias("sums")), grow)["sums"]

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(SUM_BLOCK))
    blocks = F.transform(starts, lambda k: F.slice(lengths, k, SUM_BLOCK))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), running(totals, F.lit(0)).alias("s")), lambda x: running(x["b"], x["s"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text, ...)``.

    ``spans`` is an array of ``(start, rank, end, kind, score)`` in order:
    positions in characters, end exclusive, ``rank`` the place of the kind in
    ``KINDS``. Matches of a kind are the leftmost ones that do not overlap, but
    an account number may start anywhere; one that fails its validator is
    dropped. ``score`` is ``LIKELY``, or ``DOUBTFUL`` for an account number of a
    country whose length is not known, and more with a usual context word
    shortly before the span; below ``LEAST_SCORE`` a span is dropped. A null or
    empty text has no spans. Repeated rows are searched each.
    """
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for rank, kind in enumerate(KINDS):
        found = F.when(F.col("text").rlike(kind.hint), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(1 if kind.head else 0)))
        out = out.withColumn(f"found_{kind.name}", F.when(F.size(found) > 0, found))
        # The text between matches and the matches themselves alternate; their lengths give the positions.
        between = F.when(F.col(f"found_{kind.name}").isNotNull(), F.split("text", kind.pattern, -1))
        out = out.withColumn("pairs", F.arrays_zip(between.alias("gap"), F.col(f"found_{kind.name}").alias("value")))
        matched = lambda p: F.lit(kind.head) if kind.head else F.coalesce(F.length(p["value"]), F.lit(0))
        out = out.withColumn("before", sums_before(F.transform("pairs", lambda p: F.length(p["gap"]) + matched(p))))

        def span(p: Column, k: Column) -> Column:
            start = F.get("before", k) + F.length(p["gap"])
            near = F.lower(F.right(p["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
            score = F.when(p["value"].rlike(kind.doubtful), DOUBTFUL).otherwise(LIKELY) if kind.doubtful else F.lit(LIKELY)
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(p["value"])).alias("end"),
                F.lit(kind.name).alias("kind"), (score + F.when(near, CONTEXT_ADDS).otherwise(0.0)).alias("score"), p["value"].alias("value"),
            )

        spans = F.filter(F.transform("pairs", span), lambda s: s["value"].isNotNull() & (s["score"] >= LEAST_SCORE) & confirmed(kind.name, s["value"]))
        out = out.withColumn(f"found_{kind.name}", F.transform(spans, lambda s: s.dropFields("value"))).drop("pairs", "before")
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>")
    return out.select("doc_id", F.array_sort(F.concat(*(F.coalesce(f"found_{k.name}", none) for k in KINDS))).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
