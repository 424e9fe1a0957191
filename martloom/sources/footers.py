"""Read column names from Parquet file footers on the executors."""

import re
import string
import sys
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module with the task so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_column_names(uris: pd.Series) -> pd.Series:
    def read_footer_columns(uri: str) -> list[str]:
        # Hadoop leaves non-ASCII characters unescaped and uses its own S3 URI schemes (s3a, s3n).
        escaped_uri = quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
        fs, path = FileSystem.from_uri(escaped_uri)
        return read_schema(path, filesystem=fs).names

    return uris.map(read_footer_columns)


def column_names(uri_column: str) -> Column:
    """Return each file's column names in physical order. No data pages are read."""
    return F.pandas_udf(_read_column_names, "array<string>")(uri_column)
