"""Generate synthetic labelled samples for training the secret scanner on unlabelled corpora."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    explode,
    get,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    substring,
    transform,
    upper,
    xxhash64,
)

# Common alphabets for secret keys: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in source code identifiers but may be missing from a prose corpus.
IDENTIFIER_WORDS = """
abstract access account action adapter address array async backup base batch buffer build button cache callback change
check class client column command config connection content context controller count create customer data database
debug default delete display document download element engine error event exception export factory field file filter
format frame function get global group handler header helper host http image import index input instance item java
job json key layout length library limit list load local lock log manager map max memory message method model module
name network node number object option output package page parser path payment policy pool process product project
provider proxy query queue read release remove report request resource response result retry schema search server
service session set settings size source sql src start state status storage stream string system table task template
test thread timeout type update url user util value version view widget window worker write xml zone
""".split()

_PHRASE_PATTERN = r"(?<!\S)[A-Za-z][a-z]{0,30}(?: [a-z]{1,31}){2}(?![^\s.,])"
_PHRASES_PER_DOCUMENT = 10


def _seeded_randint(upper_bound: Column | int, *seed: Column | str | int) -> Column:
    """Return a deterministic pseudo-random integer in [0, ``upper_bound``) by hashing ``seed``."""
    return pmod(
        xxhash64(*(lit(x) if isinstance(x, int) else x for x in seed)), upper_bound
    ).cast("int")


def _seeded_choice(options: list[Column], *seed: Column | str | int) -> Column:
    return get(array(*options), _seeded_randint(len(options), *seed))


def _to_identifier(phrase: Column) -> Column:
    """Convert a phrase to an identifier in a common naming style, sometimes with a numeric or date suffix."""
    words = split(lower(phrase), " ")
    capitalised = split(initcap(phrase), " ")
    styles = [
        *(array_join(words, sep) for sep in ("", "_", "-", "/")),
        *(upper(array_join(words, sep)) for sep in ("", "_")),
        *(array_join(capitalised, sep) for sep in ("", "_", "-", "/")),
        concat(words[0], array_join(F.slice(capitalised, 2, 2), "")),
    ]
    date = date_add(lit("1995-01-01").cast("date"), _seeded_randint(12_000, phrase, 1))
    suffixes = [
        _seeded_randint(100, phrase, 2).cast("string"),
        concat(
            _seeded_choice([lit(sep) for sep in "_-/"], phrase, 3),
            _seeded_randint(10**9, phrase, 4).cast("string"),
        ),
        date_format(date, "-yyyy-MM-dd"),
    ]
    return concat(
        _seeded_choice(styles, phrase, 5),
        _seeded_choice(suffixes + [lit("")] * 9, phrase, 6),
    )


def generate_labelled_samples(
    docs: DataFrame, *, per_kind: int = 10_000, text_col: str = "text"
) -> DataFrame:
    """Generate deterministic (sample, is_secret) rows of three kinds, with at most ``per_kind`` of each.

    Secrets are random strings over ``KEY_ALPHABETS``. Non-secret identifiers are built from ``IDENTIFIER_WORDS`` and
    from corpus phrases, so that long words in the corpus are not misclassified as keys. An empty corpus produces only
    the first two kinds.
    """
    ids = docs.sparkSession.range(per_kind, numPartitions=1)
    alphabet = _seeded_choice([lit(charset) for charset in KEY_ALPHABETS], "id")
    positions = sequence(lit(1), 16 + _seeded_randint(32, "id", 0))
    key_chars = transform(
        positions,
        lambda i: substring(
            "alphabet", 1 + _seeded_randint(length("alphabet"), "id", i), 1
        ),
    )
    secrets = ids.withColumn("alphabet", alphabet).select(
        array_join(key_chars, "").alias("sample")
    )

    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    random_words = (
        get(vocabulary, _seeded_randint(len(IDENTIFIER_WORDS), "id", i))
        for i in range(3)
    )
    synthetic = ids.select(concat_ws(" ", *random_words).alias("phrase"))
    stride = max(docs.count() * _PHRASES_PER_DOCUMENT // per_kind, 1)
    sampled = docs.where(pmod(xxhash64(text_col), stride) == 0)
    extracted = sampled.select(
        explode(regexp_extract_all(text_col, lit(_PHRASE_PATTERN), 0)).alias("phrase")
    )
    phrases = synthetic.union(
        extracted.distinct().orderBy(xxhash64("phrase"), "phrase").limit(per_kind)
    )
    non_secrets = phrases.select(_to_identifier(col("phrase")).alias("sample"))
    return secrets.withColumn("is_secret", lit(True)).union(
        non_secrets.withColumn("is_secret", lit(False))
    )
