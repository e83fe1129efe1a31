"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.layout import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th an er in on ed st ing ble wh".split(),
    "south": "ció ña os ue ez ll ado mi ja rr".split(),
    "east": "ж ка ло ни ст ры ва щи мо ду".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "X",
    "12 345 ... !!",
    "it's they'll I'M  don't   'quoted'\n\n\tend ",
    "ÉCOLE École école ΟΔΟΣ İstanbul STRAẞE",
    "no\N{NO-BREAK SPACE}break wide\N{IDEOGRAPHIC SPACE} next\x85line\N{LINE SEPARATOR} sep",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}e nul\x00byte \x1f\x1c unit",
    "漢字とかな 😀😀 emoji😀word ①②³",
    "new letters \U00031350\U00031351's \U0001e030a\U00011f50 9",
    "before  <|endoftext|> after<|endoftext|>x <|startoftext|> <|ENDOFTEXT|>",
    "windows\r\nline ends\r\nwindows\r\n",
    "la " * 30,
    "q" * 5000,
]


def words(rng: random.Random, num_words: int, lang: str = "north") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate one line of random words."""
    return " ".join(words(rng, num_words, lang))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with generated ones."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), num_replacements):
        parts[index] = words(rng, 1)[0]
    return " ".join(parts)


def documents(
    spark: SparkSession, texts: Iterable[str | None], langs: Iterable = ()
) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    lang_by_id = dict(enumerate(langs))
    rows = [
        (
            doc_id,
            text,
            lang_by_id.get(doc_id),
            "web",
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)
