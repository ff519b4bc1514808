"""Multiset comparison of DataFrames."""

from __future__ import annotations


def assert_same_rows(got, want, columns=None):
    cols = columns or want.columns
    g = got.select(*cols)
    w = want.select(*cols)
    missing = w.exceptAll(g)
    extra = g.exceptAll(w)
    n_missing, n_extra = missing.count(), extra.count()
    assert n_missing == 0 and n_extra == 0, (
        f"{n_missing} rows missing, {n_extra} extra;\n missing e.g. {missing.limit(3).collect()}\n"
        f" extra e.g. {extra.limit(3).collect()}"
    )
