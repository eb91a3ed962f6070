"""Small tables with odd rows, and plain-Python helpers for brute force."""

# All texts are made up for the tests.
TEXTS = [
    None, "", " ", "\n", "one", "One two", "a b c d e f g", "a b c d e f g", "A  b\tc d e f g", "日本語 テスト 🎉",
    "This line is shared by several documents.\nfirst own line", "  this line is SHARED by several documents. \nsecond",
    "This line is shared by several documents.\nThis line is shared by several documents.", "12345 67890", "word " * 30_000,
    "Ünï\u0301cödé \x00 control", "ends with a newline\n",
]


def documents(spark):
    """Odd documents with extra columns whose names clash with results."""
    rows = [(i, text, "en" if i % 2 else None, "x", -1, "mine") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, n_lines long, component string")


def components(nodes, linked):
    """Node to the smallest node reachable, by trying all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root
