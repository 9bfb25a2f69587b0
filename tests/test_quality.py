"""Profiling, cleaning and loading jobs against reference SQL, plus their laws."""

import os

import pytest

from tillroll.operators import clean


def test_line_classes_without_default_fails(spark, small_root):
    from tillroll.sources.tables import read_invoice_lines
    lines = read_invoice_lines(spark, small_root)
    partial = clean.line_class_rules()[:2]
    with pytest.raises(Exception, match="matches no classification rule"):
        clean.line_classes(lines, rules=partial, default=None).collect()
