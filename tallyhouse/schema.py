"""Order line schema: 21 fields with their CSV headers and warehouse types."""

AMOUNT_TYPE = "decimal(18,4)"
FRACTION_TYPE = "decimal(9,6)"
TOTAL_TYPE = "decimal(28,4)"

# Column name, CSV header and warehouse type of each field, in file order.
ORDER_LINE_FIELD_SPECS = (
    ("row_id", "Row ID", "bigint"),
    ("order_id", "Order ID", "string"),
    ("order_date", "Order Date", "date"),
    ("ship_date", "Ship Date", "date"),
    ("ship_mode", "Ship Mode", "string"),
    ("customer_id", "Customer ID", "string"),
    ("customer_name", "Customer Name", "string"),
    ("segment", "Segment", "string"),
    ("country_region", "Country/Region", "string"),
    ("city", "City", "string"),
    ("state", "State", "string"),
    ("postal_code", "Postal Code", "string"),
    ("region", "Region", "string"),
    ("product_id", "Product ID", "string"),
    ("category", "Category", "string"),
    ("sub_category", "Sub-Category", "string"),
    ("product_name", "Product Name", "string"),
    ("sales", "Sales", AMOUNT_TYPE),
    ("quantity", "Quantity", "int"),
    ("discount", "Discount", FRACTION_TYPE),
    ("profit", "Profit", AMOUNT_TYPE),
)

FIELDS = tuple(name for name, _, _ in ORDER_LINE_FIELD_SPECS)
HEADERS = {name: header for name, header, _ in ORDER_LINE_FIELD_SPECS}
TYPES = {name: sql_type for name, _, sql_type in ORDER_LINE_FIELD_SPECS}
TEXT_FIELDS = tuple(name for name in FIELDS if TYPES[name] == "string")
TYPED_FIELDS = tuple(name for name in FIELDS if TYPES[name] != "string")

# Valid customer segments, as defined by the business.
SEGMENTS = ("Consumer", "Corporate", "Home Office")

DIMENSIONS = (
    "ship_mode",
    "segment",
    "country_region",
    "region",
    "category",
    "sub_category",
)
ENTITY_KEYS = ("customer_id", "product_id")
LINE_KEY = ("order_id", "product_id")
BRANCH_KEY = ("state", "city")

FEATURES = ("sales", "quantity", "discount")
LABEL = "profit"
MEASURES = (*FEATURES, LABEL)
