"""Small documents made up for the tests, with the odd rows that real corpora hold."""

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, "The quick brown  fox jumps\nover the lazy dog."),
    (3, None),
    (4, ""),
    (5, " \t\r\n "),
    (6, "Größe, naïve, 日本語 text 🙂 with odd spaces<|endoftext|>and more"),
    (7, "word " * 30000),
    (8, "x" * 5000),
    (None, "A row without an id."),
    (9, "A row that is repeated."),
    (9, "A row that is repeated."),
    (-7, "A negative id."),
    *((100 + i, f"document number {i} " * (i * 7 % 40 + 1)) for i in range(40)),
]


def frame(spark, rows=TEXTS):
    """A table of documents with further columns whose names operators also use inside."""
    data = [(i, t, "en", 1, "other", None) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, id int, digest string, content string")
