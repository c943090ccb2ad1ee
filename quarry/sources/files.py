"""File trees as manifests, read with Spark's ``binaryFile`` source.

``scan_files`` produces the same shape as the workspace manifests: path, size,
mtime, SHA-256, flags and decoded text. Sensitive files get neither hash nor
text, and neither do files over 256 KiB; binary files (by extension, a NUL byte
or invalid UTF-8) get a hash but no text. UTF-16 with a byte-order mark is decoded.
Spark's file listing skips hidden names (a leading '.' or '_'), so those files
are not in the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TEXT_BYTES = 256 * 1024
# Extensions always treated as binary.
BINARY_EXTENSIONS = ["png", "jpg", "jpeg", "gif", "pdf", "zip", "gz", "tar", "xlsx", "docx", "pptx", "so", "exe",
                     "bin", "woff", "woff2", "ico", "mp3", "mp4", "parquet"]
# Paths whose contents are never hashed or read: env files, keys, credential stores.
SENSITIVE_PATH = r"(?i)(^|/)(\.env(\..*)?|id_rsa|id_ed25519|.*\.pem|.*\.key|credentials(\.json)?|\.netrc|\.npmrc)$"


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows (path relative to ``root``, size, mtime_ns, sha256, binary, sensitive, text)."""
    base = root.rstrip("/")
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.replace(".", r"\.") + "/", "")
    content = F.col("content")
    ext = F.lower(F.regexp_extract(rel, r"\.([^./]+)$", 1))
    utf16 = F.hex(F.substring(content, 1, 2)).isin("FFFE", "FEFF")
    as_utf8 = F.try_validate_utf8(content.cast("string"))
    binary = (ext.isin(*BINARY_EXTENSIONS) | (F.contains(content, F.lit(bytearray(1)))) & ~utf16
              | (as_utf8.isNull() & ~utf16))
    sensitive = rel.rlike(SENSITIVE_PATH)
    large = F.col("length") > MAX_TEXT_BYTES
    text = F.when(~binary & ~sensitive & ~large,
                  F.when(utf16, F.decode(content, "UTF-16")).otherwise(as_utf8))
    return raw.select(
        rel.alias("path"), F.col("length").alias("size"),
        (F.unix_micros("modificationTime") * 1000).alias("mtime_ns"),
        F.when(~sensitive & ~large, F.sha2(content, 256)).alias("sha256"),
        binary.alias("binary"), sensitive.alias("sensitive"), text.alias("text"))
