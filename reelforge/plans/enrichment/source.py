"""Base class for the four enrichment sources."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.attempts import build_requests
from reelforge.operators.documents import extract_map_columns, flatten_variant
from reelforge.operators.joins import pending_keys, salted_join
from reelforge.operators.ranking import first_per_key
from reelforge.plans.responses.screening import filter_valid_for_keys
from reelforge.sources.scratch import checkpoint, is_small, materialise

KEY = "request_key"


class Source(ABC):
    """A web source that defines which keys to request and how to convert responses into store rows.

    Rows are built in two steps. ``new_rows`` and ``from_saved`` are lazy and return the columns in
    ``schema``, keeping any other fields in ``payload``; reports use them directly. ``widen`` then
    scans the data to flatten those fields into columns, which only a store needs. Payload fields with
    dynamic keys (``keyed_by_data``), such as daily figures, each become a single map column instead.
    """

    name: str
    schema: str
    url_template: str
    budget: int
    row_key: tuple[str, ...] = (KEY,)

    def __init__(self, keyed_by_data: Sequence[str] = ()):
        self.keyed_by_data = keyed_by_data

    @abstractmethod
    def candidates(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per ``request_key`` to fetch from this source."""

    @abstractmethod
    def extract(self, responses: DataFrame) -> DataFrame:
        """Project valid responses to ``request_key``, ``seq`` and the fields needed after the shuffle."""

    @abstractmethod
    def from_saved(self, saved_rows: DataFrame) -> DataFrame:
        """Extract the ``schema`` columns from each saved row's ``payload``, with the same types as new rows."""

    @abstractmethod
    def report(self, rows: DataFrame) -> DataFrame:
        """Select the columns of new rows that are used for analysis, with standardised names."""

    @abstractmethod
    def merged_report(self, rows: DataFrame) -> DataFrame:
        """Select the columns common to saved and new rows, with standardised names."""

    def expand(self, responses: DataFrame) -> DataFrame:
        """Expand each response into output rows. Defaults to one row per response."""
        return responses

    def widen(self, rows: DataFrame) -> DataFrame:
        """Flatten rows for storage, with a column for every field present in the data."""
        rows = checkpoint(rows)
        return (
            flatten_variant(extract_map_columns(rows, self.keyed_by_data))
            if "payload" in rows.columns
            else rows
        )

    def cleaned(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that are valid for a merged table. Defaults to all rows."""
        return rows

    def requests(self, pending: DataFrame) -> DataFrame:
        """Add ``request_url`` to pending candidates. The fetcher is responsible for API keys."""
        return build_requests(pending, self.url_template, key=F.col(KEY))

    def row_label(self) -> Column:
        """Return a string that identifies a new row when it is merged with saved rows."""
        return F.concat_ws(":", *self.row_key)

    def new_rows(
        self,
        pending: DataFrame,
        responses: DataFrame,
        quota_stops: DataFrame | None = None,
    ) -> DataFrame:
        """Build rows from the first valid response for each pending candidate."""
        pending = pending if is_small(responses) else materialise(pending)
        first_responses = first_per_key(
            self.extract(
                filter_valid_for_keys(pending, responses, self.name, quota_stops)
            ),
            [KEY],
            "seq",
        )
        return self.expand(first_responses.join(pending, KEY))

    def rows_of_all_answers(
        self, candidates: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Build rows from every valid response for ``candidates``; ``seq`` identifies the response."""
        valid_responses = self.extract(
            filter_valid_for_keys(candidates, responses, self.name, first_only=False)
        )
        return self.expand(
            salted_join(valid_responses, candidates, KEY, keys_like=responses)
        )

    def unanswered(self, pending: DataFrame, responses: DataFrame) -> DataFrame:
        """Return the pending candidates that have no valid response."""
        pending = pending if is_small(responses) else materialise(pending)
        return pending_keys(
            pending, filter_valid_for_keys(pending, responses, self.name), KEY
        )
