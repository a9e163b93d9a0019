"""Column names and schemas shared by every stage."""

from pyspark.sql import types as T

# The 13 raw listing fields, in the order the crawler emits them.
RAW_FIELDS = [
    "listing_code",
    "title",
    "street",
    "district",
    "city",
    "area_text",
    "price_text",
    "legal_text",
    "bedrooms_text",
    "bathrooms_text",
    "posted_text",
    "description",
    "detail_url",
]

# Feed and landing keys (the crawler's Vietnamese field names), in the same order as RAW_FIELDS.
FEED_KEYS = [
    "Mã_tin",
    "Tiêu_đề",
    "Đường",
    "Quận",
    "Thành_phố",
    "Diện_tích",
    "Giá",
    "Pháp_lý",
    "Số_phòng_ngủ",
    "Số_phòng_toilet",
    "Ngày_đăng",
    "Mô_tả",
    "chi_tiet_link",
]

FEED_TO_RAW = dict(zip(FEED_KEYS, RAW_FIELDS))

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

# Store bookkeeping columns around the raw fields.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("inserted_at", T.TimestampType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

# Published English names of the raw fields (listing_code is renamed per output table).
ENGLISH_NAMES = {
    "title": "Title",
    "street": "Street_Name",
    "district": "District",
    "city": "City",
    "area_text": "Area",
    "price_text": "Price",
    "legal_text": "Legal_Status",
    "bedrooms_text": "Bedrooms",
    "bathrooms_text": "Bathrooms",
    "posted_text": "Posted_Date",
    "description": "Description",
}

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("Property_ID", T.StringType(), True),
        T.StructField("Title", T.StringType(), True),
        T.StructField("Street_Name", T.StringType(), True),
        T.StructField("District", T.StringType(), True),
        T.StructField("City", T.StringType(), True),
        T.StructField("Area", T.FloatType(), True),
        T.StructField("Price", T.LongType(), True),
        T.StructField("Legal_Status", T.StringType(), True),
        T.StructField("Bedrooms", T.IntegerType(), True),
        T.StructField("Bathrooms", T.IntegerType(), True),
        T.StructField("Posted_Date", T.DateType(), True),
        T.StructField("Description", T.StringType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

PROPERTY_COLUMNS = [
    "Property_ID",
    "Area",
    "Price",
    "Bedrooms",
    "Bathrooms",
    "Legal_Status",
    "Description",
    "Posted_Date",
]
LOCATION_COLUMNS = ["Location_ID", "District", "City", "Street_Name"]
LISTING_COLUMNS = ["Listing_ID", "Property_ID", "Location_ID", "Title"]
WIDE_COLUMNS = [
    "Title",
    "Property_ID",
    "Area",
    "Price",
    "City",
    "Bedrooms",
    "Legal_Status",
    "Bathrooms",
    "District",
    "Street_Name",
    "Description",
    "Posted_Date",
]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)
