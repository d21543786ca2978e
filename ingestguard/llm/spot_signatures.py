"""Fingerprint texts by what follows their common words and some picked ones.

Every common word (the, of, de, und) is an anchor; the next content words
after it form a chain, and the set of chains identifies a text.  Lists, tables
and other languages hold few of these words, so chains also start at every
content word whose hash is no greater than those of both its neighbours: such
words lie in every stretch of any text.  An edit changes only the chains near it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be but by for from have in is it not of on or that the this to was with
    das dem den der des die ein eine einen einer für im ist mit nicht sich und von zu
    au avec dans de des du elle en est et la le les ne par pas pour qui que sur un une
    al como con del el los las no para por se su una y""".split()
#: Content words in a chain.
CHAIN = 2


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _common(word: Column) -> Column:
    return word.isin(*sorted(set(ANCHORS)))


def _low_places(hashes: Column) -> Column:
    """Places whose hash is no greater than the one before and the one after."""
    def low(h: Column, i: Column) -> Column:
        before = F.get(hashes, F.greatest(i - 1, F.lit(0)))
        return (h <= before) & (h <= F.coalesce(F.get(hashes, i + 1), h))
    return F.filter(F.transform(hashes, lambda h, i: F.when(low(h, i), i)), lambda i: i.isNotNull())


def fingerprint(text: Column) -> Column:
    """The text's distinct chains as sorted checksums in one string.

    The beginning of a text is an anchor too.  A text of common words only is one chain.  A text without
    letters and digits, or null, has an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")

    def chains(w: Column) -> Column:
        content = F.filter(w, lambda x: ~_common(x))
        # The i-th anchor at place p has p - i content words before it.
        anchors = F.filter(F.transform(w, lambda x, p: F.when(_common(x), p)), lambda p: p.isNotNull())

        def chained(c: Column) -> Column:
            def chain(k: Column) -> Column:
                return F.crc32(F.concat_ws(" ", *(F.get(c, k + j) for j in range(CHAIN))))
            starts = F.concat(F.array(F.lit(0)), F.transform(anchors, lambda p, i: p - i),
                              _let(F.transform(c, lambda x: F.xxhash64(x)), _low_places))
            return F.transform(F.array_distinct(F.filter(starts, lambda k: k < F.size(c))), lambda k: chain(k))

        return (F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                .otherwise(_let(content, lambda c: F.when(
                    F.size(c) == 0, F.array(F.crc32(F.array_join(w, " ")))).otherwise(chained(c)))))

    return F.array_join(F.transform(F.sort_array(F.array_distinct(_let(words, chains))), lambda h: F.hex(h)), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprints, 0 where it is below ``at_least``.

    The sizes of the sets bound it, so chains are compared only where the
    bound reaches ``at_least``.  Equal fingerprints, empty ones too, have 1.
    """
    def compared(x: Column) -> Column:
        n, m = F.size(x["a"]), F.size(x["b"])
        def jaccard(both: Column) -> Column:
            return both / (n + m - both)
        found = _let(F.size(F.array_intersect(x["a"], x["b"])), jaccard)
        return F.when(F.least(n, m) >= at_least * F.greatest(n, m), F.when(found >= at_least, found).otherwise(0.0)).otherwise(0.0)

    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(_let(F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")), compared)))
