"""Column names of the transaction data model, in their fixed order."""

V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# The 30 numeric model inputs: components, amount, seconds since the first transaction.
NUMERIC_INPUTS = V_COLUMNS + ["Amount", "Time"]

# Inputs that cleaning and oversampling act on (Time is a clock, not a measurement).
MEASURE_INPUTS = V_COLUMNS + ["Amount"]

TEXT_COLUMNS = ["merchant_id", "entry_mode", "card_present"]

# Every column of the raw feed, in delivery order.
TXN_COLUMNS = ["txn_id", "ingest_ts", "Time"] + V_COLUMNS + ["Amount"] + TEXT_COLUMNS + ["Class"]

# Columns that describe a transaction, as opposed to its identity and arrival.
CONTENT_COLUMNS = [c for c in TXN_COLUMNS if c not in ("txn_id", "ingest_ts")]

LABEL = "Class"
ID = "txn_id"
