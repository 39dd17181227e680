"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Every value is validated first (checksum, octet range, calendar) and then mapped
by a keyed Feistel network one to one onto the values of its format. Equal values
get equal pseudonyms in every document, so records stay linked, a masked text still
parses, and who holds the key can undo the mapping. Built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}"
_OCTET = r"(?:0|[1-9][0-9]{0,2})"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])"
#: Formats of dates and the pattern of each; a slash date has its month first.
DATES = {
    "yyyy-MM-dd": r"(?:1[0-9]|20)[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "yyyy/MM/dd": r"(?:1[0-9]|20)[0-9]{2}/[0-9]{2}/[0-9]{2}",
    "MM/dd/yyyy": r"[0-9]{2}/[0-9]{2}/(?:1[0-9]|20)[0-9]{2}",
    "dd.MM.yyyy": r"[0-9]{2}\.[0-9]{2}\.(?:1[0-9]|20)[0-9]{2}",
}
DATE = rf"(?<![0-9./-])(?:{'|'.join(DATES.values())})(?![0-9]|[./-][0-9])"
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])"
_LOCAL = r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}"
PHONE = rf"(?<![0-9A-Za-z(+.-])(?:\+[0-9]{{1,3}}(?:[ .-]?\(?[0-9]{{2,4}}\)?){{2,4}}|(?:1[ .-])?{_LOCAL})(?![0-9A-Za-z]|-[0-9])"
PATTERN = "|".join(f"(?:{x})" for x in (MAIL, ADDRESS, DATE, CARD, PHONE))

#: Dates stay within spans of 100 Julian years of days, counted from this day.
FIRST_DAY, DAY_PARTS = "1930-01-01", (75, 487)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[part.cast("string") for part in parts]), 512)


def _number(hexes: Column) -> Column:
    return F.conv(hexes, 16, 10).cast("long")


def permute_number(value: Column, parts: tuple[int, int], key: str, use: str) -> Column:
    """Map 0 <= value < parts[0] * parts[1] one to one onto the same range."""
    a, b = parts

    def step(state: Column, turn: Column) -> Column:
        left = (state["l"] + _number(F.substring(_digest(key, F.lit(use), turn, state["r"]), 1, 12))) % a
        right = (state["r"] + _number(F.substring(_digest(key, F.lit(use), -turn, left), 1, 12))) % b
        return F.struct(left.alias("l"), right.alias("r"))

    first = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))
    turns = F.array(*[F.lit(i) for i in range(1, ROUNDS // 2 + 1)])
    return F.aggregate(turns, first, step, lambda s: s["l"] * b + s["r"])


def permute_characters(text: Column, key: str, use: str, phone: bool = False) -> Column:
    """Map ``text`` one to one onto texts of the same pattern of digits, letters and signs.

    With ``phone`` the digits 0 and 1, which cannot begin an area code, stay apart from 2 to 9.
    """

    def moved(part: Column, other: Column, turn: Column) -> Column:
        digest = _digest(key, F.lit(use), turn, other)

        def move(char: Column, at: Column) -> Column:
            code = F.ascii(char)
            sizes = [("0", "1", 2), ("2", "9", 8)] if phone else [("0", "9", 10)]
            add = _number(F.substring(digest, (at % 40) * 3 + 1, F.lit(3)))
            out = char
            for low, high, size in [*sizes, ("a", "z", 26), ("A", "Z", 26)]:
                shifted = F.chr(F.lit(ord(low)) + (code - ord(low) + add) % size)
                out = F.when(char.between(low, high), shifted).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(part, ""), move), "")

    def step(state: Column, turn: Column) -> Column:
        return F.struct(state["r"].alias("l"), moved(state["l"], state["r"], turn).alias("r"))

    half = F.floor(F.length(text) / 2).cast("int")
    first = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), first, step, lambda s: F.concat(s["l"], s["r"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _laid_out(digits: Column, like: Column) -> Column:
    """Put ``digits`` where ``like`` has its digits."""
    place = lambda at: F.length(_digits(F.substring(like, F.lit(1), at + 1)))
    return F.array_join(F.transform(F.split(like, ""), lambda char, at: F.when(
        char.between("0", "9"), F.substring(digits, place(at), F.lit(1))).otherwise(char)), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn's sum; every second digit counts double, the last one if ``doubled`` is 0."""
    def add(total: Column, item: Column) -> Column:
        twice = item["d"] * 2
        return total + F.when(item["at"] % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(item["d"])

    items = F.transform(F.split(F.reverse(digits), ""), lambda c, at: F.struct(c.cast("int").alias("d"), at.alias("at")))
    return F.aggregate(items, F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """Keep the first digit, permute the rest and set the check digit anew."""
    digits = _digits(value)
    first = F.substring(digits, 1, 1)
    inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
    payload = F.concat(first, permute_characters(inner, key, "card"))
    check = F.pmod(-luhn_sum(payload, 0), F.lit(10)).cast("string")
    valid = first.between("2", "6") & (luhn_sum(digits, 1) % 10 == 0)
    return F.when(valid, _laid_out(F.concat(payload, check), value)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^(?:\+[0-9]{1,3}[ .-]?|1[ .-])", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _laid_out(permute_characters(_digits(rest), key, "phone", phone=True), rest))


def _mail(value: Column, key: str) -> Column:
    host = F.regexp_extract(value, r"@(.*)\.", 1)
    name = F.substring_index(value, "@", 1)
    ending = F.substring_index(value, ".", -1)
    return F.concat(permute_characters(name, key, "mail"), F.lit("@"), permute_characters(host, key, "host"), F.lit("."), ending)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    whole = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    made = permute_number(whole, (65536, 65536), key, "address")
    parts = [F.shiftright(made, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.array_max(octets) < 256, F.concat_ws(".", *parts)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    span = DAY_PARTS[0] * DAY_PARTS[1]
    out = value
    for form, pattern in DATES.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        made = permute_number(F.pmod(day, F.lit(span)), DAY_PARTS, key, "date") + day - F.pmod(day, F.lit(span))
        shown = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), made.cast("int")), form)
        out = F.when(value.rlike(f"^{pattern}$"), F.coalesce(shown, value)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it is not valid."""
    return (
        F.when(value.contains("@"), _mail(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^{CARD}$"), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace all personal values in ``column`` and count the changed ones in n_pseudonyms.

    Covers e-mail addresses, IPv4 addresses, dates of four formats, payment card numbers
    with a right check digit and phone numbers. Other columns stay; an own column
    n_pseudonyms is replaced. Null texts stay null with a count of 0, texts
    without such values stay as they are, and repeated rows change alike.
    """
    text = F.col(column)
    values = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    found = docs.drop("n_pseudonyms").withColumn("_values", F.coalesce(values, F.array().cast("array<string>")))
    found = found.withColumn("_made", F.transform("_values", lambda value: pseudonym(value, key)))
    whole = F.array_join(
        F.zip_with(F.split(text, PATTERN, -1), F.col("_made"), lambda rest, made: F.concat(rest, F.coalesce(made, F.lit("")))), ""
    )
    changed = F.size(F.filter(F.zip_with("_values", "_made", lambda a, b: a != b), lambda x: x))
    return found.select(
        *[F.when(F.size("_values") > 0, whole).otherwise(text).alias(c) if c == column else F.col(c) for c in docs.columns if c != "n_pseudonyms"],
        changed.cast("long").alias("n_pseudonyms"),
    )
