"""Parse a document's JSON text into its id, timestamps and inputs.

A document is one save of a calculation:

    {"_id": {"$oid": text}, "created_date": {"$date": epoch ms}, "last_modified_date": {"$date": epoch ms},
     "inputs": [{"name": text, "value": anything}, ...]}

It is well-formed if it is a single complete object with that id and both timestamps. Its entries are the
elements of inputs whose name is a non-empty string. An entry's value is the decoded content for strings,
and the verbatim JSON otherwise. If an object has duplicate keys, the last one takes precedence.

Most documents take the fast path (`is_plain`): they fully match a grammar strict enough that `from_json`
reads them verbatim, so they never leave the JVM. All others fall back to `parse_exact`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import from_epoch_millis
from loadwright.operators.projections import with_columns_evaluated_once
from loadwright.operators.sizes import spread
from loadwright.plans.calculations.exact_reader import parse_exact

OID = "calculation_oid"
CREATED = "created_date"
MODIFIED = "last_modified_date"
FIXED_COLUMNS = [OID, CREATED, MODIFIED]

# Fast-path grammar, where ~ stands for optional whitespace. Possessive quantifiers avoid a backtracking stack.
UNESCAPED_CHAR = r'[^"\\\x00-\x1f]'
STRING = rf'"(?:{UNESCAPED_CHAR}++|\\["\\/bfnrt]|\\u(?![dD])\p{{XDigit}}{{4}})*+"'
# Numbers that round-trip unchanged through a double or long. Excludes -0, 1e3, 1.50, 0.0001 and 12345678.9.
NUMBER = r"(?!-0(?!\.)|-?0\.000|-?0\d)-?(?:\d{1,7}+\.(?:\d{1,8}+(?<!0)|0)|\d{1,18}+)"
# Nested strings are stricter because Spark re-serializes some escapes and characters inside arrays and objects.
INNER_STRING = r'"[\x20\x21\x23-\x5b\x5d-\x{d7ff}]*+"'
INNER_VALUE = rf"(?:{INNER_STRING}|{NUMBER}|true|false|null)"
INNER_MEMBER = rf"{INNER_STRING}~:~{INNER_VALUE}"
FLAT_CONTAINER = rf"\[~(?:{INNER_VALUE}~(?:,~{INNER_VALUE}~)*+)?\]|\{{~(?:{INNER_MEMBER}~(?:,~{INNER_MEMBER}~)*+)?\}}"
VALUE = rf"(?:{STRING}|{NUMBER}|true|false|null|{FLAT_CONTAINER})"
ENTRY = rf'\{{~"name"~:~(?!""){STRING}~,~"value"~:~{VALUE}~\}}'
TIME = r'\{~"\$date"~:~([1-9]\d{0,14})~\}'
DOCUMENT_HEADER = rf'\A~\{{~"_id"~:~\{{~"\$oid"~:~"({UNESCAPED_CHAR}*+)"~\}}~,~"created_date"~:~{TIME}~,~"last_modified_date"~:~{TIME}'
OTHER_MEMBER = (
    rf'(?!"(?:_id|created_date|last_modified_date|inputs)"){INNER_STRING}~:~{VALUE}'
)
DOCUMENT = rf'{DOCUMENT_HEADER}~,~"inputs"~:~\[~{ENTRY}~(?:,~{ENTRY}~)*+\]~(?:,~{OTHER_MEMBER}~)*+\}}~\z'
WHITESPACE = r"[ \t\n\r]*+"
# Below this document size, no key or string can hit a length limit of Spark's JSON parser.
MAX_FAST_PATH_BYTES = 50_000

NAMES_AND_VALUES = """if(
    is_plain,
    from_json(json_string, 'inputs array<struct<name: string, value: string>>').inputs,
    transform(exact.inputs, entry -> named_struct('name', entry.name, 'value', entry.value)))"""


def parse_documents(
    documents: DataFrame, with_types: bool = False, *, as_read: bool = False
) -> DataFrame:
    """Return each document with its id, timestamps, flaw (null if well-formed), has_entries and inputs.

    inputs holds each entry's name and value. On the fast path it is parsed only for documents that pass
    the filters on the other columns. `with_types` adds each value's JSON type, which requires `parse_exact`.
    `as_read` skips repartitioning if the documents span enough files. Malformed documents never cause a failure.
    """
    json_col = F.col("json_string")
    use_fast_path = (
        F.lit(False)
        if with_types
        else (F.octet_length(json_col) < MAX_FAST_PATH_BYTES)
        & json_col.rlike(_expand_whitespace(DOCUMENT))
    )
    routed_df = with_columns_evaluated_once(
        spread(documents, as_read=as_read).select(json_col), is_plain=use_fast_path
    )
    parsed_df = routed_df.withColumn(
        "exact", parse_exact(F.when(~F.col("is_plain"), json_col))
    )

    def extract_header_field(group: int, field: str, sql_type: str) -> Column:
        fast_path_value = F.regexp_extract(
            json_col, _expand_whitespace(DOCUMENT_HEADER), group
        ).cast(sql_type)
        return F.when(F.col("is_plain"), fast_path_value).otherwise(
            F.col(f"exact.{field}")
        )

    parsed_df = with_columns_evaluated_once(
        parsed_df,
        oid=extract_header_field(1, "oid", "string"),
        created=extract_header_field(2, "created", "bigint"),
        modified=extract_header_field(3, "modified", "bigint"),
        flaw=F.expr("if(json_string IS NULL, 'null_document', exact.flaw)"),
        has_entries=F.expr("coalesce(is_plain OR size(exact.inputs) > 0, false)"),
    )
    timestamps = [
        from_epoch_millis(F.col("created")).alias(CREATED),
        from_epoch_millis(F.col("modified")).alias(MODIFIED),
    ]
    inputs = F.expr("exact.inputs" if with_types else NAMES_AND_VALUES).alias("inputs")
    return parsed_df.select(
        json_col, F.col("oid").alias(OID), *timestamps, "flaw", "has_entries", inputs
    )


def _expand_whitespace(pattern: str) -> str:
    return pattern.replace("~", WHITESPACE)
