"""Rendering, writing and checking the pipe-delimited delivery file.

Lines are built as native string expressions (no per-value function call) and
written by executors with the text sink in parallel, range-sorted part files.
Delivery needs one named file, so the parts are then streamed, in order, into
that name by the JVM's file-system API while a SHA-256 digest is computed on
the way; no row is collected to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civix import spec
from civix.functions.ordering import with_row_number

# A field split: | outside double quotes.  The lookahead sees an even number of
# quotes up to the end of the line; possessive quantifiers keep it linear.
SPLIT_OUTSIDE_QUOTES = r'\|(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def render_field(c: Column) -> Column:
    """One field as file text: NULL is empty, CR and LF become spaces, | or " forces quoting."""
    v = F.translate(F.coalesce(c.cast("string"), F.lit("")), "\r\n", "  ")
    needs_quotes = v.contains(spec.FILE_DELIMITER) | v.contains('"')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def render_lines(extract: DataFrame) -> DataFrame:
    """Each extract row as (upn, csv_line); lines are never truncated."""
    fields = [render_field(F.col(c)) for c in spec.EXTRACT_COLUMNS]
    return extract.select("upn", F.concat_ws(spec.FILE_DELIMITER, *fields).alias("csv_line"))


def _file_rows(lines: DataFrame, header: str) -> DataFrame:
    """Header and data lines with the columns of the file order: (ord, upn, csv_line)."""
    head = lines.sparkSession.createDataFrame([(0, None, header)], "ord int, upn string, csv_line string")
    return head.unionByName(lines.select(F.lit(1).alias("ord"), "upn", "csv_line"))


FILE_ORDER = ("ord", "upn", "csv_line")


def render_file(lines: DataFrame, header: str = spec.FILE_HEADER) -> DataFrame:
    """The file's lines with 1-based line numbers: header, then data by UPN text and line.

    Strings compare by UTF-8 bytes, which is code-point order. Numbering uses a
    range sort with per-partition offsets, so no task sees every line.
    """
    numbered = with_row_number(_file_rows(lines, header), list(FILE_ORDER), name="line_no")
    return numbered.select(F.col("line_no").cast("long"), "csv_line")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def write_extract(lines: DataFrame, out_dir: str, file_name: str, header: str = spec.FILE_HEADER) -> DataFrame:
    """Write header and lines as ``<out_dir>/<file_name>`` and return its manifest row.

    Bytes: the UTF-8 byte-order mark, then every line in file order ended by LF.
    Writing again with the same inputs gives the same bytes (the name is replaced).
    """
    spark = lines.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging_{file_name}"
    rows = _file_rows(lines, header)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, *FILE_ORDER).sortWithinPartitions(*FILE_ORDER)
     .select("csv_line").write.mode("overwrite").option("lineSep", "\n").text(staging))
    # Lines are counted from the staged parts, read in parallel, before they are joined.
    n_lines = spark.read.option("lineSep", "\n").text(staging).count()

    jvm, conf, final_path, fs = _jvm_fs(spark, f"{out_dir}/{file_name}")
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = sorted((s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    digest = jvm.java.security.MessageDigest.getInstance("SHA-256")
    raw_out = fs.create(final_path, True)
    out = jvm.java.security.DigestOutputStream(raw_out, digest)
    try:
        out.write(bytearray(spec.BYTE_ORDER_MARK))
        for p in parts:
            inp = fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(inp, out, conf, False)
            finally:
                inp.close()
    finally:
        out.close()
    sha = "".join(f"{b & 0xFF:02x}" for b in digest.digest())
    n_bytes = fs.getFileStatus(final_path).getLen()
    fs.delete(staging_path, True)
    return spark.createDataFrame([(file_name, n_lines, n_bytes, sha)],
                                 "file_name string, n_lines bigint, n_bytes bigint, sha256 string")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a delivered file split on LF only, so a CR stays visible in its line.

    ``is_first`` marks line 1: the first line of the split that starts at byte 0.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.input_file_block_start().alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    first_pos = raw.where(F.col("_block") == 0).agg(F.min("_pos").alias("_first"))
    return (raw.join(F.broadcast(first_pos), F.col("_pos") == F.col("_first"), "left")
            .select(F.regexp_replace("line", "^\\uFEFF", "").alias("line"),
                    F.is_valid_utf8("line").alias("is_utf8"),  # of the bytes as read: the replacement repairs them
                    F.col("_first").isNotNull().alias("is_first")))


def _file_ends(spark: SparkSession, path: str) -> tuple[bytes, bytes]:
    """First three and last byte of a file, read with two small positioned reads."""
    jvm, conf, p, fs = _jvm_fs(spark, path)
    size = fs.getFileStatus(p).getLen()
    inp = fs.open(p)
    try:
        head = bytes(inp.read() & 0xFF for _ in range(min(3, size)))
        last = b""
        if size:
            inp.seek(size - 1)
            last = bytes([inp.read() & 0xFF])
    finally:
        inp.close()
    return head, last


def split_fields(line: Column) -> Column:
    """The fields of a line, split on | outside double quotes (quotes kept)."""
    return F.split(line, SPLIT_OUTSIDE_QUOTES)


def unquote(field: Column) -> Column:
    """Undo the file's quoting of one field."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def validate_structure(spark: SparkSession, path: str, header: str = spec.FILE_HEADER) -> DataFrame:
    """Structure checks of a delivered file: bom, header, field_count, utf8, stray_newline, quoting."""
    head, last = _file_ends(spark, path)
    lines = _read_lines(spark, path)
    fields = split_fields(F.col("line"))
    bad_quote = F.size(F.filter(fields, lambda f: F.when(
        f.startswith('"'),
        (F.length(f) < 2) | ~f.endswith('"')
        | F.replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit("")).contains('"'))
        .otherwise(f.contains('"'))))
    counts = lines.agg(
        F.count(F.when(F.col("is_first") & (F.col("line") != F.lit(header)), 1)).alias("header_bad"),
        F.sum(F.when(F.col("is_first"), 1).otherwise(0)).alias("has_first"),
        F.count(F.when(~F.col("is_first") & (F.size(fields) != len(spec.EXTRACT_COLUMNS)), 1)).alias("field_count"),
        F.count(F.when(~F.col("is_utf8"), 1)).alias("utf8"),
        F.coalesce(F.sum(F.length("line") - F.length(F.replace("line", F.lit("\r"), F.lit("")))), F.lit(0)).alias("cr"),
        F.coalesce(F.sum(F.when(~F.col("is_first"), bad_quote)), F.lit(0)).alias("quoting"),
    )
    bom_bad = 0 if head == spec.BYTE_ORDER_MARK else 1
    last_bad = 0 if last == b"\n" else 1
    return counts.selectExpr(
        f"stack(6, 'bom', CAST({bom_bad} AS BIGINT),"
        " 'header', CAST(IF(coalesce(has_first, 0) = 0, 1, header_bad) AS BIGINT),"
        " 'field_count', CAST(field_count AS BIGINT),"
        " 'utf8', CAST(utf8 AS BIGINT),"
        f" 'stray_newline', CAST(cr + {last_bad} AS BIGINT),"
        " 'quoting', CAST(quoting AS BIGINT)) as (check_name, n_failed)")


def parse_file(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of a delivered file parsed into the twelve named text fields (quotes undone)."""
    lines = _read_lines(spark, path).where(~F.col("is_first"))
    parsed = lines.select(F.transform(split_fields(F.col("line")), unquote).alias("f"))
    return parsed.select(*[F.get("f", i).alias(c) for i, c in enumerate(spec.EXTRACT_COLUMNS)])


MONEY_TEXT = r"^-?[0-9]+\.[0-9]{2}$"
DOB_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def validate_fields(parsed: DataFrame) -> DataFrame:
    """Field rules over parsed data lines: dob_present, gender_code, money_numeric, upn_present, upn_unique."""
    dob_ok = F.col("dob").rlike(DOB_TEXT) & F.try_to_timestamp(F.col("dob"), F.lit("dd/MM/yyyy")).isNotNull()
    money_bad = F.lit(False)
    for c in ("arrears", "credit"):
        v = F.coalesce(F.col(c), F.lit(""))
        money_bad = money_bad | ((v != "") & ~v.rlike(MONEY_TEXT))
    upn_counts = parsed.groupBy("upn").agg(F.count(F.lit(1)).alias("n"))
    per_line = parsed.agg(
        F.count(F.when(~F.coalesce(dob_ok, F.lit(False)), 1)).alias("dob_present"),
        F.count(F.when(~F.coalesce(F.col("gender"), F.lit("")).isin(*spec.GENDER_OUTPUT_CODES), 1)).alias("gender_code"),
        F.count(F.when(money_bad, 1)).alias("money_numeric"),
        F.count(F.when(F.coalesce(F.col("upn"), F.lit("")) == "", 1)).alias("upn_present"))
    unique = upn_counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("upn_unique"))
    rules = ["dob_present", "gender_code", "money_numeric", "upn_present"]
    first = per_line.selectExpr(
        f"stack({len(rules)}, " + ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules) + ") as (rule, n_failed)")
    return first.unionByName(unique.select(F.lit("upn_unique").alias("rule"), F.col("upn_unique").cast("long").alias("n_failed")))


def reconcile_file(control: DataFrame, parsed: DataFrame, rejects: DataFrame,
                   person: DataFrame, arrears: DataFrame, dependents: DataFrame) -> DataFrame:
    """Source against delivered file plus rejects for persons, debt, credit and dependents.

    ``control`` is the control-totals row, ``parsed`` the parsed file, ``rejects``
    the reject report; rejected money is summed once per arrears row of a rejected person.
    """
    dec = "decimal(20,2)"
    rejected_ids = rejects.select("person_id").distinct()
    src = control.select(
        F.col("persons_in_source").cast(dec).alias("persons"),
        F.coalesce("total_arrears_source", F.lit(0)).cast(dec).alias("debt"),
        F.coalesce("total_credit_source", F.lit(0)).cast(dec).alias("credit"),
        F.col("total_dependents_source").cast(dec).alias("dependents"))
    file = parsed.agg(
        F.count(F.lit(1)).cast(dec).alias("persons"),
        F.coalesce(F.sum(F.col("arrears").try_cast(dec)), F.lit(0)).cast(dec).alias("debt"),
        F.coalesce(F.sum(F.col("credit").try_cast(dec)), F.lit(0)).cast(dec).alias("credit"),
        F.coalesce(F.sum(F.col("num_dependents").try_cast("long")), F.lit(0)).cast(dec).alias("dependents"))
    rej_money = (arrears.join(rejected_ids, "person_id", "left_semi")
                 .agg(F.coalesce(F.sum(F.col("debt").cast(spec.STORE_MONEY_TYPE)), F.lit(0)).cast(dec).alias("debt"),
                      F.coalesce(F.sum(F.col("credit").cast(spec.STORE_MONEY_TYPE)), F.lit(0)).cast(dec).alias("credit")))
    rej_deps = dependents.join(rejected_ids, "person_id", "left_semi").agg(F.count(F.lit(1)).cast(dec).alias("dependents"))
    rej_n = rejects.agg(F.count(F.lit(1)).cast(dec).alias("persons"))

    def long_form(df: DataFrame, side: str, measures: list[str]) -> DataFrame:
        stack = ", ".join(f"'{m}', `{m}`" for m in measures)
        return df.selectExpr(f"stack({len(measures)}, {stack}) as (measure, value)").select(
            "measure", F.lit(side).alias("side"), "value")

    measures = ["persons", "debt", "credit", "dependents"]
    allv = (long_form(src, "source", measures)
            .unionByName(long_form(file, "file", measures))
            .unionByName(long_form(rej_n, "rejected", ["persons"]))
            .unionByName(long_form(rej_money, "rejected", ["debt", "credit"]))
            .unionByName(long_form(rej_deps, "rejected", ["dependents"])))
    wide = allv.groupBy("measure").agg(
        *[F.sum(F.when(F.col("side") == s, F.col("value"))).cast(dec).alias(s) for s in ("source", "file", "rejected")])
    return wide.select("measure", "source", "file", "rejected",
                       (F.col("source") == F.col("file") + F.col("rejected")).alias("balanced"))


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a delivered file as (line_no, csv_line), numbered in file order.

    Lines are ordered by the byte offset of their split and their position in it.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.regexp_replace("value", "^\\uFEFF", "").alias("csv_line"),
                   F.input_file_block_start().alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    numbered = with_row_number(raw, ["_block", "_pos"], name="line_no")
    return numbered.select(F.col("line_no").cast("long"), "csv_line")
