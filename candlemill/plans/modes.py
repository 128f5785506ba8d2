"""Output modes for jobs that build a table: preview a few rows, return all rows without writing, or write them."""

from typing import Literal, get_args

from pyspark.sql import DataFrame

from candlemill.catalog import TableSpec
from candlemill.errors import InvalidOptionError
from candlemill.operators.keys import latest_n_per_group
from candlemill.workspace import Workspace

Mode = Literal["preview", "run", "write"]
PREVIEW_ROWS = 5


def apply_output_mode(
    workspace: Workspace, spec: TableSpec, df: DataFrame, mode: Mode, **notes
) -> DataFrame:
    """Preview, return or write ``df`` according to ``mode``. Only 'write' modifies the stored table."""
    if mode not in get_args(Mode):
        raise InvalidOptionError(
            f"mode must be one of {', '.join(get_args(Mode))}, not {mode!r}"
        )
    if mode == "preview":
        return preview(spec, df)
    return workspace.replace(spec, df, **notes) if mode == "write" else df


def preview(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the latest ``PREVIEW_ROWS`` rows for each ticker."""
    return latest_n_per_group(df, ["ticker"], [spec.time], PREVIEW_ROWS).drop("recency")
