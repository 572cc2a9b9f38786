import uuid

import pytest
from coldshelf.sources.named_tables import InPlaceDatabase
from tests.comparing import rows_of
from tests.shop import january

COLUMNS = "n int, day date, region string"
DUE = [(1, january(1), "a/b 5%"), (2, january(2), None)]
KEPT = [(3, january(20), None)]


@pytest.mark.parametrize(
    "name, message",
    [("/data/sales", "is a folder"), ("no_such_table", "no plain Parquet")],
)
def test_rejects_folder_paths_and_unknown_tables(spark, tmp_path, name, message):
    with pytest.raises(ValueError, match=message):
        InPlaceDatabase(spark, str(tmp_path), {name: "day"})
