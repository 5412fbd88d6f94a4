"""Small helpers shared by the tests."""


def rows(df, *cols):
    """Sorted tuples of ``cols`` (default: all columns)."""
    selected = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in selected.collect())
