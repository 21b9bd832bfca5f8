"""Copies of guest rows without real names and emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONSONANTS = "bdfghjklmnprstvz"  # one for each hexadecimal digit
VOWELS = "aaaaeeeeiiiioooo"
SYLLABLES = 12  # of two letters, six bits: 72 bits keep the stand-ins of different texts apart
DOMAIN = "@guest.test"
SHORT = 150  # characters of an email that leave room for a domain


def anonymised(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with invented text in first_name, last_name and email.

    Two stand-ins of a column are equal exactly if their originals are, also when case and outer
    spaces are ignored on both sides. NULL, empty texts and texts of spaces stay. Stand-ins keep outer
    spaces and the places of capital letters, and are longer than 200 characters exactly if their
    originals are; a text with over 30 outer spaces can miss that. Another ``key`` gives other stand-ins.
    The key stands in the query plan, so keep the event log as safe as the originals.
    """
    return rows.withColumns({
        "first_name": _stand_in("first_name", key), "last_name": _stand_in("last_name", key), "email": _stand_in("email", key, DOMAIN),
    })


def _stand_in(column: str, key: str, domain: str = "") -> Column:
    text, core = F.col(column), F.trim(column)
    plain = F.lower(core)
    digest = F.sha2(F.concat(F.lit(f"{key}\n{column}\n"), plain).cast("binary"), 256)
    consonants, vowels = (
        F.split(F.substring(F.translate(digest, "0123456789abcdef", letters), start, SYLLABLES), "")
        for letters, start in ((CONSONANTS, 1), (VOWELS, 1 + SYLLABLES))
    )
    word = F.array_join(F.zip_with(consonants, vowels, lambda one, two: F.concat(one, two)), "")
    length = F.greatest(F.length(plain), F.lit(2 * SYLLABLES))
    word = F.substring(F.repeat(word, F.ceil(length / (2 * SYLLABLES)).cast("int")), F.lit(1), length)
    # Where the original differs from its lower case, the stand-in has a capital letter.
    capital = F.zip_with(F.split(core, ""), F.split(plain, ""), lambda one, two: one != two)
    cased = F.array_join(F.zip_with(F.split(word, ""), capital, lambda own, up: F.when(up, F.upper(own)).otherwise(own)), "")
    name = F.when(core == plain, word).otherwise(cased)
    if domain:
        name = F.concat(name, F.when(F.length(plain) <= SHORT, domain).otherwise(""))
    before = F.length(text) - F.length(F.ltrim(text))
    after = F.length(text) - F.length(F.rtrim(text))
    return F.when(core == "", text).otherwise(F.concat(F.repeat(F.lit(" "), before), name, F.repeat(F.lit(" "), after)))
