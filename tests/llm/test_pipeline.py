"""The whole pipeline on made-up documents with planted copies, repeats and leaks."""

from __future__ import annotations

import random
import time
from meshwork.llm.html_text import PageText


def test_cells_below_a_spanning_cell_keep_their_column():
    page = "<table><tr><th rowspan=2>a<th>b<th>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>"
    assert PageText(convert_charrefs=True).render(page).split("\n") == ["a  b  c", "   d  e", "f     g"]


def test_deeply_nested_page_takes_time_in_proportion():
    page = PageText(convert_charrefs=True)
    start = time.perf_counter()
    assert page.render("<div>x" * 40000).count("x") == 40000
    assert time.perf_counter() - start < 10
