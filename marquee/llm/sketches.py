"""Fingerprints of documents that tell which paragraphs differ between two versions.

A text is cut into short paragraphs and each becomes a 64-bit digest. An invertible
Bloom lookup table holds a set of digests in a few cells: every digest is added to
one cell of each third, and a cell keeps a count and two exclusive-or sums. Two
tables subtract cell by cell, which cancels what both sides share; what is left is
peeled from cells that hold a single digest.

A sketch is a list of such tables, more for longer texts, and digests are dealt to them
by value. A table that can't be peeled by itself is made anew with more cells, so every
sketch can list its digests. ``fingerprint`` writes a sketch as text and
``read_fingerprint`` reads it back. Everything is built from column expressions, row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph runs on to the first sentence or line end after so many characters.
LEAST_CHARS, MOST_CHARS = 64, 256
#: Mean number of digests in a table, at most.
TABLE_DIGESTS = 8
#: Cells of a table, first and in later attempts; each is a multiple of three.
ATTEMPTS = (18, 48, 192, 768)
ROUNDS = 8
#: Hexadecimal digits of a cell's count, digest and check sum.
CELL_DIGITS = (4, 16, 8)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the paragraphs of ``text``; a null or empty text has none."""
    pattern = rf"(?s).{{1,{LEAST_CHARS}}}[^.!?\n]{{0,{MOST_CHARS}}}[.!?\s]*"
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(3)).bitwiseAND(F.lit(0xFFFFFFFF))


def _item(n: Column, key: Column, cells: Column) -> Column:
    """A digest to be added ``n`` times, with its cell in each third."""
    third = (cells / 3).cast("int")
    at = F.array(*[(F.pmod(F.xxhash64(key, F.lit(i)), third) + third * i).cast("int") for i in range(3)])
    return F.struct(n.alias("n"), key.alias("key"), _check(key).alias("check"), at.alias("at"))


def _added(cell: Column, n: Column, other: Column) -> Column:
    return F.struct(
        (cell["n"] + n).cast("int").alias("n"), cell["key"].bitwiseXOR(other["key"]).alias("key"),
        cell["check"].bitwiseXOR(other["check"]).alias("check"))


def _put(cells: Column, items: Column) -> Column:
    return F.transform(cells, lambda cell, i: F.aggregate(
        F.filter(items, lambda x: F.array_contains(x["at"], i)), cell, lambda c, x: _added(c, x["n"], x)))


def table(digests: Column, cells: Column) -> Column:
    """The cells that hold a set of digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    items = F.transform(digests, lambda key: _item(F.lit(1), key, cells))
    return _with(items, lambda x: _put(F.array_repeat(empty, cells), x))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: _added(a, -b["n"], b))


def peel(cells: Column) -> Column:
    """The digests of a table or a difference as (n, key), n being 1 for the left side and -1 for the right; null on failure."""

    def step(state: Column, turn: Column) -> Column:
        # Turns alternate: find cells with a single digest, then take these digests out everywhere.
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"])))
        found = F.array_distinct(F.transform(single, lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))
        gone = F.transform(state["new"], lambda x: _item(-x["n"], x["key"], F.size(state["cells"])))
        seek = F.struct(state["cells"].alias("cells"), found.alias("new"), state["all"].alias("all"), F.lit(False).alias("seeking"))
        take = F.struct(_with(gone, lambda x: _put(state["cells"], x)).alias("cells"), F.slice(state["new"], 1, 0).alias("new"),
                        F.concat(state["all"], state["new"]).alias("all"), F.lit(True).alias("seeking"))
        # A search that finds nothing is the last one.
        return F.when((turn == 0) & state["seeking"], seek).when(F.size(state["new"]) > 0, take).otherwise(state)

    none = F.array().cast("array<struct<n:int,key:long>>")
    first = F.struct(cells.alias("cells"), none.alias("new"), none.alias("all"), F.lit(True).alias("seeking"))
    turns = F.array(*[F.lit(i % 2) for i in range(2 * ROUNDS)])
    empty = lambda s: ~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0))
    return F.aggregate(turns, first, step, lambda s: F.when(empty(s), s["all"]))


def _peelable(digests: Column) -> Column:
    """The smallest table from which all ``digests`` can be read again."""
    tried = lambda cells: F.get(F.filter(F.array(table(digests, cells)), lambda t: peel(t).isNotNull()), F.lit(0))
    none = F.lit(None).cast("array<struct<n:int,key:long,check:long>>")
    return F.aggregate(F.array(*[F.lit(n) for n in ATTEMPTS]), none, lambda made, cells: F.coalesce(made, tried(cells)))


def sketch(digests: Column) -> Column:
    """Tables of a set of digests, a power of two of them; null counts as no digests.

    Digests are dealt in two steps, so that a long text isn't searched once for each table.
    """
    digests = F.coalesce(digests, F.array().cast("array<long>"))
    bits = F.when(F.size(digests) <= TABLE_DIGESTS, 0).otherwise(
        F.length(F.bin(F.floor((F.size(digests) - 1) / TABLE_DIGESTS))))
    power = lambda n: F.pow(F.lit(2), n).cast("long")
    sizes = F.struct(digests.alias("all"), power(F.floor(bits / 2)).alias("groups"), power(bits).alias("tables"))

    def group(made: Column, i: Column) -> Column:
        own = F.filter(made["all"], lambda key: F.pmod(key, made["groups"]) == i)
        numbers = F.sequence(i, made["tables"] - 1, made["groups"])
        return _with(own, lambda keys: F.transform(numbers, lambda j: _with(
            F.filter(keys, lambda key: F.pmod(key, made["tables"]) == j), _peelable)))

    return _with(sizes, lambda made: F.flatten(F.transform(
        F.sequence(F.lit(0).cast("long"), made["groups"] - 1), lambda i: group(made, i))))


def difference(left: Column, right: Column) -> Column:
    """Digests that only one of two sketches holds, as (n, key).

    Tables are subtracted and peeled. Where they hold too many different digests for
    their cells, or differ in size, both sides are listed and compared.
    """
    flipped = lambda keys: F.transform(keys, lambda x: F.struct((-x["n"]).cast("int").alias("n"), x["key"].alias("key")))
    listed = lambda sides: F.transform(sides, lambda tables: F.flatten(F.transform(tables, peel)))
    apart = lambda sides: _with(listed(sides), lambda s: F.concat(F.array_except(s[0], s[1]), flipped(F.array_except(s[1], s[0]))))
    # Pairs of table lists: one pair for each table, or a single pair of all tables.
    pairs = F.when(F.size(left) == F.size(right), F.zip_with(left, right, lambda a, b: F.array(F.array(a), F.array(b)))).otherwise(
        F.array(F.array(left, right)))
    alike = lambda p: (F.size(p[0]) == 1) & (F.size(p[1]) == 1) & (F.size(p[0][0]) == F.size(p[1][0]))
    return F.flatten(F.transform(pairs, lambda p: F.coalesce(F.when(alike(p), peel(subtract(p[0][0], p[1][0]))), apart(p))))


def compare(left: Column, right: Column) -> Column:
    """What two sketches tell about their texts.

    A struct of likeness (shared digests as a share of both sides' mean, 1 for two empty
    sides), and only_left and only_right, the digests that one side has alone.
    """
    held = lambda tables: F.aggregate(F.flatten(tables), F.lit(0), lambda n, c: n + c["n"]) / 3
    only = lambda s, n: F.transform(F.filter(s["apart"], lambda x: x["n"] == n), lambda x: x["key"])
    return _with(F.struct(difference(left, right).alias("apart"), (held(left) + held(right)).alias("total")), lambda s: F.struct(
        F.when(s["total"] == 0, 1.0).otherwise(1 - F.size(s["apart"]) / s["total"]).alias("likeness"),
        only(s, 1).alias("only_left"), only(s, -1).alias("only_right")))


def fingerprint(tables: Column) -> Column:
    """A sketch as text: base64 of each table's cells, joined by full stops. Equal sets of digests have equal texts."""
    shown = lambda c: F.concat(*[F.lpad(F.hex(c[name]), digits, "0") for name, digits in zip(("n", "key", "check"), CELL_DIGITS)])
    packed = F.transform(tables, lambda cells: F.base64(F.unhex(F.array_join(F.transform(cells, shown), ""))))
    return F.regexp_replace(F.array_join(packed, "."), r"\s", "")


def read_fingerprint(text: Column) -> Column:
    """The sketch that ``fingerprint`` wrote."""
    count, key, check = CELL_DIGITS
    width = sum(CELL_DIGITS)

    def cell(digits: Column) -> Column:
        number = lambda start, size: F.conv(F.substring(digits, start, size), 16, -10).cast("long")
        return F.struct(number(1, count).cast("int").alias("n"), number(1 + count, key).alias("key"), number(1 + count + key, check).alias("check"))

    cells = lambda packed: F.transform(F.regexp_extract_all(F.hex(F.unbase64(packed)), F.lit(f".{{{width}}}"), F.lit(0)), cell)
    return F.transform(F.split(text, r"\."), cells)
