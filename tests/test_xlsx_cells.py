"""The XLSX reader parses cells without running an XPath search per cell."""

from unittest.mock import patch
from xml.etree import ElementPath

import pytest

from stockwright.sources.xlsx import read_sheets
from tests.spreadsheets import make_workbook


@pytest.mark.parametrize("shared_text", [True, False])
def test_xpath_search_count_does_not_scale_with_cell_count(shared_text):
    content = make_workbook(
        {"Sheet": [["n", "name"], *([n, f"x{n}"] for n in range(200))]}, shared_text
    )
    with patch.object(
        ElementPath, "iterfind", wraps=ElementPath.iterfind
    ) as iterfind_spy:
        sheets = read_sheets(content, {"Sheet": ["n", "name"]})
    expected_rows = [
        (n + 2, [("number", str(n)), ("text", f"x{n}")]) for n in range(200)
    ]
    assert sheets == {"Sheet": ("ok", [], expected_rows)}
    assert iterfind_spy.call_count < 5
