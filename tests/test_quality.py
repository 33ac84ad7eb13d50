"""Quality reports, sketches and sampling."""

from __future__ import annotations

import math

import pytest

from starwright.functions.text import canonical_text
from starwright.operators import sampling
from starwright.plans.reports import fill_defaults


def test_canonical_form_ignores_case_spaces_and_accent_form():
    composed = "Café Manager"
    decomposed = "Café manager"
    assert canonical_text(composed) == canonical_text("  " + decomposed.upper() + " ")
