"""Builders for small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random

from pyspark.sql import functions as F

from wavetally.session import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "de": "sch ei ung ch ge ver be ö ü ie tz pf lich keit zu au ß".split(),
    "el": "κα το νο με λη σο πρα θε ρι μα δυ φω".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row text_key spans score fingerprint root keeper blob path findings items n_words copies rate target size "
    "source_size lot count place stays key digest host _salt _salts _right_doc_id _right_source earlier_spans"
).split() + ["a.b c"]


def generate_prose(seed, num_words=80, language="en", words_per_line=40):
    """Generate sentences of synthetic words. Different seeds produce texts with no passages in common."""
    rng = random.Random(f"{language} {seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    sentences_per_line = words_per_line // 10
    return "\n".join(
        " ".join(sentences[i : i + sentences_per_line])
        for i in range(0, len(sentences), sentences_per_line)
    )


def generate_low_quality_text(seed, num_words=80):
    """Generate a navigation menu, all-caps text or repeated words, depending on the seed."""
    text = generate_prose(f"junk {seed}", num_words)
    repetitive_text = " ".join(
        word for word in text.split()[: max(num_words // 8, 1)] for _ in range(8)
    )
    return [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        repetitive_text,
    ][seed % 3]


def make_edge_case_rows():
    """Return ``(id, text)`` pairs with nulls, blanks, unusual characters, a long text, and duplicate ids and rows."""
    return [
        (-5, None),
        (1, ""),
        (2, " \t\r\n\v\f \n"),
        (3, "One"),
        (4, "Two  WORDS"),
        (5, "\ufeffÉ İ ß \u00a0 😀 e\u0301 \x00 \x1f 漢字かな \U0010ffff"),
        (6, "1234 -- 5678 ?!"),
        (7, generate_prose("long", 60_000)),
        (8, generate_prose("twice")),
        (8, generate_prose("twice")),
        (9, generate_prose("first with this id")),
        (9, generate_prose("second with this id")),
        (None, generate_prose("no id")),
        (None, generate_prose("no id either")),
        (None, None),
        (2**63 - 1, generate_prose("greatest id")),
    ]


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    return create_local_dataframe(spark, rows, schema)


def with_conflicting_columns(df):
    """Add columns of several types whose names collide with the operators' internal column names."""
    values = (
        F.lit("extra"),
        F.array(F.lit(1)),
        F.create_map(F.lit("k"), F.lit(2)),
        F.lit(None).cast("double"),
    )
    return df.select(
        "*",
        *(
            values[i % len(values)].alias(name)
            for i, name in enumerate(INTERNAL_COLUMN_NAMES)
        ),
    )
