"""Size limits low enough for a few dozen rows to exercise the large-data code paths."""

from wickline import session

TINY_LIMITS = {
    session.SLICE_ROWS.key: "16",
    session.BROADCAST_BYTES.key: "0",
    session.TASK_ROWS.key: "12",
    session.BATCH_BYTES.key: "1",
    session.BLOCK_PRODUCTS.key: "4",
}
