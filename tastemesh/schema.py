"""Column names and table schemas shared by the whole library."""

from dataclasses import dataclass

RATING_KEY = ["user_id", "item_id"]
ITEM_PAIR = ["item_a", "item_b"]

HISTORY_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
REQUEST_SCHEMA = "user_id bigint, item_id bigint"
PAIR_SCHEMA = "item_a bigint, item_b bigint"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, withdrawn boolean, "
    "rated_at timestamp, received_at timestamp"
)


@dataclass(frozen=True)
class MatrixSide:
    """One side of the rating matrix: its name, its id column and the other side's id column."""

    name: str
    id: str
    other: str

    @property
    def pair_names(self) -> dict[str, str]:
        """Map generic pair columns to this side's column names, such as ``id_a`` to ``item_a``."""
        return {"id_a": f"{self.name}_a", "id_b": f"{self.name}_b"}


USERS = MatrixSide("user", id="user_id", other="item_id")
ITEMS = MatrixSide("item", id="item_id", other="user_id")
SIDES = (USERS, ITEMS)
