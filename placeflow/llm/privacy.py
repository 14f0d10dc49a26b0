"""Format-preserving pseudonyms for personal data.

Card, phone and social security numbers, IPv4 addresses and dates that pass
their format's checks are permuted within that format by a keyed Feistel
network, so equal values get equal pseudonyms in every document and different
values stay different.  E-mail addresses become a keyed digest at a reserved
domain.  Everything runs in built-in functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import free_name, read_table

ROUNDS = 8
KEY_SETTING = "spark.placeflow.pseudonymSecret"  # Spark hides the values of settings with "secret" in their name

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "date": r"(?<![0-9A-Za-z./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9A-Za-z/-])",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])",
    "phone": r"(?<![0-9A-Za-z+])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4})(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
}
ANY = "|".join(PATTERNS.values())


def feistel(value: Column, left: Column, right: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``left * right - 1``.

    The number is split into a part below ``left`` and one below ``right``;
    every round adds a keyed digest of one part to the other, modulo its size.
    """

    def mixed(part: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), step.cast("string"), part.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def round_(s: Column, step: Column) -> Column:
        turn = step % 2 == 0
        return F.struct(
            F.when(turn, (s["a"] + mixed(s["b"], step) % left) % left).otherwise(s["a"]).alias("a"),
            F.when(turn, s["b"]).otherwise((s["b"] + mixed(s["a"], step) % right) % right).alias("b"),
        )

    parts = F.struct(_quotient(value, right).alias("a"), (value % right).cast("long").alias("b"))
    steps = F.array(*(F.lit(i) for i in range(ROUNDS)))
    return F.aggregate(steps, parts, round_, lambda s: s["a"] * right + s["b"])


def _quotient(value: Column, by: Column) -> Column:
    return F.call_function("div", value, by)


def _number(text: Column) -> Column:
    return text.cast("long")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _laid_out(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, one by one."""
    places = F.sequence(F.lit(1), F.char_length(value))
    return F.array_join(
        F.transform(
            places,
            lambda i: F.when(
                value.substr(i, F.lit(1)).rlike("[0-9]"),
                digits.substr(F.char_length(_digits(value.substr(F.lit(1), i))), F.lit(1)),
            ).otherwise(value.substr(i, F.lit(1))),
        ),
        "",
    )


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a digit text, modulo 10; 0 for a valid number."""
    n = F.char_length(digits)

    def weighted(i: Column) -> Column:
        d = digits.substr(i, F.lit(1)).cast("int")
        return F.when((n - i) % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), n), weighted), F.lit(0), lambda s, d: s + d) % 10


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def _permuted(digits: Column, key: Column, kind: str) -> Column:
    n = F.char_length(digits)
    half = (n / 2).cast("int")
    return F.lpad(feistel(_number(digits), _power(n - half), _power(half), key, kind).cast("string"), n, F.lit("0"))


def _card(v: Column, key: Column) -> Column:
    """A valid card number's pseudonym: same first digit and layout, valid check digit."""
    d = _digits(v)
    n = F.char_length(d)
    body = F.concat(d.substr(1, 1), _permuted(d.substr(F.lit(2), n - 2), key, "card"))
    check = (10 - _luhn(F.concat(body, F.lit("0")))) % 10
    return F.when(_luhn(d) == 0, _laid_out(v, F.concat(body, check.cast("string"))))


def _phone(v: Column, key: Column) -> Column:
    """Numbers of 8 to 15 digits: the last ten digits (or all but the first) are permuted."""
    d = _digits(v)
    n = F.char_length(d)
    kept = F.greatest(n - 10, F.when(v.startswith("+"), 1).otherwise(0))
    new = F.concat(d.substr(F.lit(1), kept), _permuted(d.substr(kept + 1, n), key, "phone"))
    return F.when(n.between(8, 15), _laid_out(v, new))


def _ssn(v: Column, key: Column) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001 stay in that range."""
    area, group, serial = (_number(v.substr(a, n)) for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    new = feistel(place, F.lit(898 * 99), F.lit(9999), key, "ssn")
    head = _quotient(new, F.lit(9999))
    index = _quotient(head, F.lit(99)) + 1
    parts = ((index + (index > 665).cast("int"), 3), (head % 99 + 1, 2), (new % 9999 + 1, 4))
    return F.when(valid, F.concat_ws("-", *(F.lpad(x.cast("string"), n, F.lit("0")) for x, n in parts)))


def _ip(v: Column, key: Column) -> Column:
    octets = F.transform(F.split(v, r"\."), lambda o: o.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o)
    new = feistel(value, F.lit(65536), F.lit(65536), key, "ip")
    texts = [(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)]
    return F.when(F.forall(octets, lambda o: o < 256), F.concat_ws(".", *texts))


def _date(v: Column, key: Column) -> Column:
    """Dates of the years 1000 to 9999 move within their century.

    A century has 36,525 days if its first year is a multiple of 400, else
    36,524; both are products that suit the Feistel network.  Numeric dates are
    read with the day first, or with the month first if only that is a date.
    """
    out = None
    for shape, sep, formats in (
        (r"^[0-9]{4}-", "-", ["yyyy-MM-dd"]),
        (r"/", "/", ["dd/MM/yyyy", "MM/dd/yyyy"]),
        (r"\.", ".", ["dd.MM.yyyy", "MM.dd.yyyy"]),
    ):
        for f in formats:
            day = F.try_to_timestamp(v, F.lit(f)).cast("date")
            first = F.make_date(F.year(day) - F.year(day) % 100, F.lit(1), F.lit(1))
            leap = F.year(first) % 400 == 0
            left, right = (F.when(leap, a).otherwise(b).cast("long") for a, b in ((75, 92), (487, 397)))
            moved = feistel(F.datediff(day, first).cast("long"), left, right, key, "date")
            new = F.date_format(F.date_add(first, moved.cast("int")), f)
            case = v.rlike(shape) & day.isNotNull() & (F.year(day) >= 1000)
            out = F.when(case, new) if out is None else out.when(case, new)
    return out


def _email(v: Column, key: Column) -> Column:
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", key, F.lower(v)), 256), 1, 16), F.lit("@pseudonym.invalid"))


PSEUDONYMS: dict[str, Callable[[Column, Column], Column]] = {
    "email": _email,
    "ssn": _ssn,
    "date": _date,
    "ip": _ip,
    "phone": _phone,
    "card": _card,
}


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and counts of it.

    All rows and columns stay.  The columns ``n_email``, ``n_ssn``, ``n_date``,
    ``n_ip``, ``n_phone`` and ``n_card`` are added, or replaced if they exist.
    A value that fails its format's check stays as it is.  Null and empty texts
    stay null and empty, with counts of 0.

    Whoever has the key can undo the pseudonyms.  It is read from a table of one
    row, so that no plan, and so no log of plans, shows it.
    """
    text, held, secret = F.col("text"), free_name(docs, "found"), free_name(docs, "key")
    key_table = docs.sparkSession.createDataFrame([(key,)], "key string")

    def replaced(v: Column) -> Column:
        kind, new = None, None
        for name, pattern in PATTERNS.items():
            case, pseudonym = v.rlike(f"^(?:{pattern})$"), PSEUDONYMS[name](v, F.col(secret))
            kind = F.when(case, F.lit(name)) if kind is None else kind.when(case, F.lit(name))
            new = F.when(case, pseudonym) if new is None else new.when(case, pseudonym)
        return F.struct(kind.alias("kind"), v.alias("old"), new.alias("new"))

    # Only texts with a digit or an at sign are searched.
    none = F.array().cast("array<struct<kind:string,old:string,new:string>>")
    found = F.when(
        text.rlike("[0-9@]"), F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replaced)
    ).otherwise(none)
    pairs = F.arrays_zip(F.split(text, ANY, -1).alias("gap"), F.col(held).alias("match"))
    rebuilt = F.array_join(
        F.transform(pairs, lambda p: F.concat(p["gap"], F.coalesce(p["match"]["new"], p["match"]["old"], F.lit("")))),
        "",
    )

    def count(kind: str) -> Column:
        return F.size(F.filter(held, lambda m: (m["kind"] == kind) & m["new"].isNotNull())).cast("long")

    counts = {f"n_{kind}": count(kind) for kind in PATTERNS}
    changed = docs.withColumn(secret, key_table.scalar()).withColumn(held, found)
    return changed.withColumns({"text": F.when(F.size(held) > 0, rebuilt).otherwise(text)} | counts).drop(held, secret)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key is the setting ``spark.placeflow.pseudonymSecret``.  Without one
    every run takes a new random key: values stay linked within the run's
    result, and nobody can undo them.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymize(read_table(spark, folder, "documents").select("doc_id", "text"), key)
