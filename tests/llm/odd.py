"""Synthetic edge-case corpus: nulls, blanks, duplicates, unusual Unicode and one very long text."""

from random import Random

import pyarrow as pa

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = [
    "variant",
    "row",
    "digest",
    "kept",
    "copy",
    "spans",
    "ids",
    "length",
    "start",
    "rank",
]

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("n_chars", pa.int64()),
    ]
    + [(name, pa.string()) for name in COLLIDING_COLUMNS]
)
LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])
EMBEDDINGS_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12345 !?",
    "Two Words",
    "two   words\n",
    "It's  they're ''s 'll\n\n\n  don't'd 'S",
    "a <|endoftext|>  <|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "café café İstanbul ΟΔΟΣ ǅ ½ ٣ \x00\x1c\x85  x 　",
    "日本語のテキスト、そして😀👩‍👩‍👧 한국어",
    "é" * 333,
    "ab" * 700 + " " * 300,
]


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta ri mo ken su la pe do ni"
) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 7 + [",", "."]) for _ in range(num_words)
    )


def texts() -> list[str | None]:
    rng = Random(4)
    story = generate_text(rng, 900)
    passage = generate_text(rng, 60, "ü ñ é ö")
    line = generate_text(rng, 30)[:97]
    return [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *[story] * 6,
        story + " more",
        story.upper(),
        *[
            f"{generate_text(rng, 20)}{passage[offset:]}{generate_text(rng, 20)}"
            for offset in (40, 0, 7, 0)
        ],
        *[f"{generate_text(rng, 20)}{line}{generate_text(rng, 20)}" for _ in range(30)],
    ]


def documents(rows: list[tuple[int | None, str | None]]) -> pa.Table:
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "extra")
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": text and "xx",
            "n_chars": text and len(text),
        }
        for doc_id, text in rows
    ]
    records = [
        {**record, "n_chars": record["n_chars"] or None, **extra_columns}
        for record in records
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def tables() -> dict[str, pa.Table]:
    rng, corpus = Random(8), texts()
    ids = rng.sample(range(-50, 500), len(corpus) - 1) + [2**62]
    labels = [
        {"doc_id": doc_id, "quality": rng.choice([1, 1, None])} for doc_id in ids[14:]
    ]
    vectors = [
        [rng.choice([-0.3, 0, 0.2, 0.9]) * (n % 3) for _ in range(6)]
        for n in range(300)
    ]
    vectors[50], vectors[100] = None, [1.0] * 5 + [None]
    vectors[7], vectors[150] = [float("inf")] * 6, [float("nan")] * 6
    return {
        "documents": documents(list(zip(ids, corpus))),
        "labels": pa.Table.from_pylist([*labels, {"quality": 1}], LABELS_SCHEMA),
        "embeddings": pa.table(
            [range(len(vectors)), vectors], schema=EMBEDDINGS_SCHEMA
        ),
    }
