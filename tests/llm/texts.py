"""Synthetic text data for tests, including many edge cases."""

from random import Random

from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh sh ly".split(),
    "fr": "eau oi ou é è ai eux que ç ment elle ier".split(),
    "de": "sch ein ung keit ä ü ß ge ver pf ich zu".split(),
    "ru": "ст но ен ов ни пр ра ко ый ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  THEY'LL we've 'tis\n\n\nend.  \n",
    "x\x00y \x1c\x1f z\x85 \xa0 a  　\n b ",
    "İstanbul İYİ. ΟΔΟΣ. Straße, é́ ́a ǅ ﬁ!",
    "日本語のテキスト。한국어, हिन्दी! 😀👩‍👩‍👧 \U0010fffd",
    "<|endoftext|> <s>a</s> <unk> <0x41> ▁ ▁▁a▁ <|startoftext|>.",
    "3.14, 1,000;²:½!? ... a.b,c",
    "a" * 3000,
    " " * 700 + "ab" * 900,
]


def generate_text(rng, num_words, language="en"):
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_sample_texts():
    """Return the edge cases twice, one text per language, random strings and one very long text."""
    rng = Random(1)
    fragments = [
        *" \n\t.,;:!?'\xa0",
        "  ",
        "'s",
        "é",
        "à",
        "語",
        "7",
        "The",
        "in",
        "▁",
        "😀",
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, 200, language).title() for language in SYLLABLES),
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)),
        (generate_text(rng, 500) + ".\n") * 250,
    ]


def make_documents_df(spark, texts, ids=None):
    return make_df(
        spark, "doc_id bigint, text string", list(zip(ids or range(len(texts)), texts))
    )


def add_conflicting_columns(df, *names):
    """Add string columns with the given names, plus names likely to collide with operator internals."""
    common_names = [
        "id",
        "count",
        "start",
        "end",
        "serial",
        "id_key",
        "text_key",
        "part",
        "a.b",
    ]
    return df.withColumns({name: lit("mine") for name in [*common_names, *names]})
