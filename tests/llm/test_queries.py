"""Text queries against SQL that states the same result."""

import pytest

from reelstats.llm import queries
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exact_duplicate_documents(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(queries.exact_duplicate_documents(spark, folder), folder, queries.EXACT_DUPLICATE_DOCUMENTS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents_without_common_lines(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = queries.documents_without_common_lines(spark, folder)
    assert_same(found, folder, queries.DOCUMENTS_WITHOUT_COMMON_LINES_SQL)
