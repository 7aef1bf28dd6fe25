"""Fixed schemas of the input tables and of the feature-file layout.

Inputs are always read with these schemas, never inferred, so a change in
the files surfaces as an error rather than as a silent type change.
"""

from pyspark.sql import types as T

SPAN = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("font", T.StringType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
])

LINE = T.StructType([
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("spans", T.ArrayType(SPAN)),
])

BLOCK = T.StructType([
    T.StructField("number", T.IntegerType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("lines", T.ArrayType(LINE)),
])

PAGE_LAYOUTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("blocks", T.ArrayType(BLOCK)),
])

PDF_FILES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("declared_pages", T.IntegerType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("parse_error", T.StringType()),
])

PDF_UPLOADS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

LINE_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("block_number", T.IntegerType()),
    T.StructField("line_index", T.IntegerType()),
    T.StructField("is_heading", T.IntegerType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

# The labelled feature-file layout used for training: text, nine model
# features, page number and the label.
FEATURE_ROWS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("font_size", T.DoubleType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("distance_above", T.DoubleType()),
    T.StructField("line_height", T.DoubleType()),
    T.StructField("line_len", T.DoubleType()),
    T.StructField("bold", T.IntegerType()),
    T.StructField("first_caps", T.IntegerType()),
    T.StructField("all_caps", T.IntegerType()),
    T.StructField("is_ending_with_fullstop", T.IntegerType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
])

ANALYSIS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("challenge_info", T.StructType([
        T.StructField("challenge_id", T.StringType()),
        T.StructField("test_case_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ])),
    T.StructField("documents", T.ArrayType(T.StructType([
        T.StructField("filename", T.StringType()),
        T.StructField("title", T.StringType()),
    ]))),
    T.StructField("persona", T.StructType([T.StructField("role", T.StringType())])),
    T.StructField("job_to_be_done", T.StructType([T.StructField("task", T.StringType())])),
    T.StructField("submitted_at", T.TimestampType()),
])

TABLES = {
    "page_layouts": PAGE_LAYOUTS,
    "pdf_files": PDF_FILES,
    "pdf_uploads": PDF_UPLOADS,
    "line_labels": LINE_LABELS,
    "feature_rows": FEATURE_ROWS,
    "analysis_requests": ANALYSIS_REQUESTS,
}

# Columns a labelled feature file must have before training; the raw
# distance_from_top column is optional.
REQUIRED_FEATURE_COLUMNS = [
    "text", "font_size", "x0", "distance_above", "line_height", "line_len",
    "bold", "first_caps", "all_caps", "is_ending_with_fullstop",
    "page_number", "label",
]

# The nine numeric inputs of the heading classifier, in model order.
MODEL_FEATURES = [
    "font_size", "x0", "distance_above", "line_height", "line_len",
    "bold", "first_caps", "all_caps", "is_ending_with_fullstop",
]

# The five geometric features standardised per document.
ZSCORE_FEATURES = ["font_size", "x0", "distance_above", "line_height", "line_len"]

# Column order of the per-document feature CSV written for annotation.
FEATURE_CSV_COLUMNS = [
    "text", "font_size", "x0", "distance_above", "line_height", "line_len",
    "bold", "first_caps", "all_caps", "is_ending_with_fullstop",
    "distance_from_top", "page_number", "label",
]

FEATURE_CSV = T.StructType(
    [f for f in FEATURE_ROWS.fields if f.name not in ("page_number", "label")]
    + [T.StructField("distance_from_top", T.DoubleType()),
       T.StructField("page_number", T.IntegerType()),
       T.StructField("label", T.IntegerType())]
)
