"""Document and web page text jobs: token estimates, budgets, URL screening, redaction, payload kinds, articles.

Whole texts are processed (no prefixes); all text work is built-in string and
regular-expression functions except URL screening, whose IP-literal notations
(octal, hex, shortened IPv4, IPv6 with embedded IPv4) are parsed by a small
Arrow-batched pandas UDF using Python's ``ipaddress``.
"""

from __future__ import annotations

import ipaddress
import re
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

CJK = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"


# ---------------------------------------------------------------- token estimates and budgets

def cjk_chars(text: Column) -> Column:
    """Code points of ``text`` in the Han, Hiragana, Katakana and Hangul scripts."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(CJK))


def token_estimate(chars: Column, cjk: Column) -> Column:
    """About four characters a token, two in the CJK scripts."""
    return (F.floor((chars - cjk) / 4) + F.floor(cjk / 2)).cast("bigint")


def count_tokens(docs: DataFrame) -> DataFrame:
    """Per document: code points, CJK code points and the token estimate, plus its language's total.

    The per-language total is an aggregate joined back (languages are few), not a
    window over a whole language.
    """
    rows = docs.select("doc_id", "lang", F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("chars"),
                       cjk_chars(F.col("text")).cast("bigint").alias("cjk"))
    rows = rows.withColumn("tokens", token_estimate(F.col("chars"), F.col("cjk")))
    per_lang = rows.groupBy(F.col("lang").alias("_lang")).agg(F.sum("tokens").cast("bigint").alias("lang_tokens"))
    return rows.join(per_lang, rows["lang"].eqNullSafe(per_lang["_lang"])).select(
        "doc_id", "lang", "chars", "cjk", "tokens", "lang_tokens")


def _marker(skipped: Column) -> Column:
    return F.concat(F.lit("\n... [middle truncated: "), skipped.cast("string"), F.lit(" chars skipped] ...\n"))


def budget_text(text: Column, max_chars: int) -> tuple[Column, Column]:
    """(text cut to ``max_chars`` code points keeping head and tail around a marker, whether it was cut)."""
    if max_chars <= 0:
        return text, F.lit(False)
    n = F.length(text)
    m = F.length(_marker(n))
    kept = F.greatest(F.lit(max_chars) - m, F.lit(0))
    head = F.floor(kept / 2).cast("int")
    tail = (kept - head).cast("int")
    skipped = n - kept
    out = F.when(n <= max_chars, text).when(kept == 0, F.substring(text, 1, max_chars)).otherwise(
        F.concat(F.substring(text, 1, head), _marker(skipped), _suffix(text, tail)))
    return out, F.coalesce(n > max_chars, F.lit(False))


def _suffix(text: Column, count: Column) -> Column:
    """The last ``count`` code points of ``text``."""
    return F.substr(text, F.length(text) - count + 1, count)


def budget_documents(docs: DataFrame, max_chars: int = 2000) -> DataFrame:
    out, cut = budget_text(F.col("text"), max_chars)
    return docs.select("doc_id", out.alias("out"), cut.alias("cut"))


# ---------------------------------------------------------------- URL screening

PRIVATE_V4 = [ipaddress.ip_network(n) for n in (
    "0.0.0.0/8", "10.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.168.0.0/16", "198.18.0.0/15", "224.0.0.0/4", "240.0.0.0/4")]
PRIVATE_V6 = [ipaddress.ip_network(n) for n in ("::/128", "::1/128", "fc00::/7", "fe80::/10")]


def _v4_part(part: str) -> int | None:
    if re.fullmatch(r"0[xX][0-9a-fA-F]*", part):
        return int(part[2:] or "0", 16)
    if re.fullmatch(r"0[0-7]+", part):
        return int(part, 8)
    if re.fullmatch(r"0|[1-9][0-9]*", part):
        return int(part)
    return None


def parse_ipv4(host: str) -> ipaddress.IPv4Address | None:
    """An IPv4 literal in 1 to 4 dotted parts of decimal, octal or hex; the last part fills the rest."""
    parts = host.split(".")
    if parts and parts[-1] == "" and len(parts) > 1:
        parts = parts[:-1]
    if not 1 <= len(parts) <= 4:
        return None
    values = [_v4_part(p) for p in parts]
    if any(v is None for v in values):
        return None
    *front, last = values
    if any(v > 255 for v in front) or last >= 256 ** (5 - len(values)):
        return None
    number = 0
    for v in front:
        number = number * 256 + v
    number = number * 256 ** (5 - len(values)) + last
    return ipaddress.IPv4Address(number)


def _private(addr: ipaddress.IPv4Address | ipaddress.IPv6Address) -> bool:
    if isinstance(addr, ipaddress.IPv6Address):
        if addr.ipv4_mapped is not None:
            return _private(addr.ipv4_mapped)
        return any(addr in n for n in PRIVATE_V6)
    return any(addr in n for n in PRIVATE_V4)


def screen_url(url: str | None) -> tuple[bool, str | None]:
    """(allowed, reason) of one URL."""
    if url is None:
        return False, "invalid"
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname
    except ValueError:
        return False, "invalid"
    if parts.scheme.lower() not in ("http", "https"):
        return False, "scheme"
    if not host:
        return False, "invalid"
    host = host.lower()
    if host == "localhost" or host.endswith(".localhost"):
        return False, "localhost"
    if parts.netloc.rsplit("@", 1)[-1].startswith("["):
        try:
            return (False, "private") if _private(ipaddress.IPv6Address(host.split("%", 1)[0])) else (True, None)
        except ValueError:
            return False, "invalid"
    v4 = parse_ipv4(host)
    if v4 is not None and _private(v4):
        return False, "private"
    return True, None


SCREEN = StructType([StructField("allowed", BooleanType()), StructField("reason", StringType())])


@pandas_udf(SCREEN)
def screen_urls_udf(urls: pd.Series) -> pd.DataFrame:
    results = [screen_url(u) for u in urls]
    return pd.DataFrame({"allowed": [a for a, _ in results], "reason": [r for _, r in results]})


def screen_urls(pages: DataFrame) -> DataFrame:
    s = screen_urls_udf(F.col("url"))
    return pages.select("page_id", "url", s["allowed"].alias("allowed"), s["reason"].alias("reason"))


# ---------------------------------------------------------------- redaction

_SECRET_NAME = r"(?:secret|token|password|passwd|api[_-]?key|private[_-]?key|access[_-]?key)"
# A quote as it stands in JSON, or in JSON that is itself a string inside JSON.
_QUOTE = r"\\*[\"']?"
# (pattern, replacement) pairs applied in order; each names what it masks.
REDACTIONS = [
    (r"(/home/|/Users/)[^/\s\"']+", "$1<user>"),                                       # home directories
    (r"(?i)\b([a-z]:\\+Users\\+)(?:[^\\/:*?\"<>|\r\n]{1,64}(?=\\)|[^\\/:*?\"'<>|\s]+)", "$1<user>"),  # on Windows
    (r"(?i)\b([a-z][a-z0-9+.-]*://)[^/\s:@\"'<>]*:[^/\s\"'<>]+@", "$1<redacted>@"),    # URL credentials
    (rf"(?i)([?&](?:key|sig|signature|[\w.-]*{_SECRET_NAME}[\w.-]*)=)[^&#\s\"'<>\\]+", "$1<redacted>"),  # secret query values
    (rf"(?im)^(\s*(?:set-)?cookie\s*:\s*)[^\s=;]+=[^\r\n]*", "$1<redacted>"),           # cookie headers
    (rf"(?i)\b((?:set-)?cookie{_QUOTE}\s*[:=]\s*{_QUOTE})[^\s=;\"']+=[^\r\n\"'\\]*", "$1<redacted>"),  # and quoted ones
    (r"(?i)\b(authorization\s*:\s*digest\s)[^\r\n]+", "$1<redacted>"),                 # authorization headers
    (rf"(?i)\b(authorization{_QUOTE}\s*[:=]\s*{_QUOTE}(?:(?:basic|bearer|negotiate|token|apikey)\s+)?)[^\s\"'\\]+",
     "$1<redacted>"),
    (r"(?i)\b(Bearer\s+)[A-Za-z0-9._~+/=-]{8,}", "$1<redacted>"),                       # bearer tokens
    (rf"(?i)(--{_SECRET_NAME}[= ])(?!<redacted>)\S+", "$1<redacted>"),                  # command-line flags
    (rf"(?i)\b(\w*{_SECRET_NAME}\w*{_QUOTE}\s*+[=:]\s*+)(?!<redacted>)"
     r"((?<level>\\+)\".*?(?<!\\)\k<level>\"|\"(?:[^\"\\]++|\\.)*+\"|'[^']*'|\S+)", "$1<redacted>"),  # secret assignments
    (r"\b(sk-[A-Za-z0-9_-]{16,}|AKIA[0-9A-Z]{16}|ghp_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|"
     r"AIza[0-9A-Za-z_-]{35})\b", "<redacted>"),                                       # well-known API key shapes
]


def redact(text: Column, known_secrets: list[str] | None = None) -> Column:
    out = text
    for pattern, replacement in REDACTIONS:
        out = F.regexp_replace(out, pattern, replacement)
    for secret in sorted(known_secrets or [], key=len, reverse=True):  # one may be part of a longer one
        if len(secret) >= 8:
            out = F.regexp_replace(out, _quote(secret), "<redacted>")
    return out


def _quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def redact_documents(docs: DataFrame, known_secrets: list[str] | None = None) -> DataFrame:
    out = redact(F.col("text"), known_secrets)
    return docs.select("doc_id", out.alias("text"), F.coalesce(out != F.col("text"), F.lit(False)).alias("changed"))


# ---------------------------------------------------------------- payload kinds

def profile_payloads(docs: DataFrame) -> DataFrame:
    """Kind of each document's text and what describes it: JSON keys, CSV columns, code symbols or counts.

    A CSV has a header and at least five rows, all with the same number of columns.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    s = F.regexp_replace(t, r"^(?U)\s+|(?U)\s+$", "")
    v = F.try_parse_json(s)
    schema = F.schema_of_variant(v)
    first_line = F.regexp_extract(s, r"^([^\n]*)", 1)
    lines = F.size(F.split(s, "\n"))
    commas = F.array_distinct(F.transform(F.split(F.regexp_replace(s, r'"[^"]*"', ""), "\n"),
                                          lambda line: F.regexp_count(line, F.lit(","))))
    kind = (F.when(s == "", F.lit("empty"))
            .when(schema.startswith("OBJECT"), F.lit("json_object"))
            .when(schema.startswith("ARRAY"), F.lit("json_array"))
            .when(s.rlike(r"^<\?xml|^<([A-Za-z][\w:-]*)[^>]*>[\s\S]*</\1>$"), F.lit("xml"))
            .when((lines >= 6) & (F.size(commas) == 1) & first_line.rlike(r"^[^,]+(,[^,]*)+$"), F.lit("csv"))
            .when(s.rlike(r"(?m)^(def |class |import |from \S+ import |function |const |let |#include)"),
                  F.lit("code"))
            .when(s.rlike(r"(?m)^(---\n)?[A-Za-z_][\w-]*:( .*)?$") & ~s.contains(". "), F.lit("yaml"))
            .otherwise(F.lit("text")))
    keys = F.when(schema.startswith("OBJECT"), F.json_object_keys(s))
    columns = F.when(kind == "csv", F.transform(F.split(first_line, ","), lambda c: F.trim(c)))
    symbols = F.when(kind == "code", F.regexp_extract_all(s, F.lit(r"(?m)^(?:def|class|function)\s+(\w+)"), 1))
    return docs.select("doc_id", kind.alias("kind"), keys.alias("keys"), columns.alias("columns"),
                       symbols.alias("symbols"), lines.cast("bigint").alias("lines"),
                       F.size(F.split(s, r"\s+")).cast("bigint").alias("words"), F.length(t).alias("chars"))


# ---------------------------------------------------------------- articles from web pages

def _strip_tags(html: Column) -> Column:
    return F.regexp_replace(html, r"<[^>]+>", "")


def _unescape(text: Column) -> Column:
    out = text
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def extract_articles(pages: DataFrame) -> DataFrame:
    """Title and main-content Markdown of each page, with image links made absolute.

    Scripts, styles, navigation, headers, footers and asides are dropped; the
    main content is the ``<article>`` or ``<main>`` element when present, else
    the body. Headings, paragraphs, list items and images become Markdown.
    """
    html = F.regexp_replace(F.col("html"), r"(?is)<(script|style|nav|header|footer|aside|noscript)\b.*?</\1>", "")
    title = _unescape(F.regexp_replace(F.regexp_extract(F.col("html"), r"(?is)<title[^>]*>(.*?)</title>", 1),
                                       r"(?U)\s+", " "))
    main = F.coalesce(
        F.nullif(F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*)</article>", 1), F.lit("")),
        F.nullif(F.regexp_extract(html, r"(?is)<main\b[^>]*>(.*)</main>", 1), F.lit("")),
        F.nullif(F.regexp_extract(html, r"(?is)<body\b[^>]*>(.*)</body>", 1), F.lit("")), html)
    origin = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    folder = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^?#]*/)", 1)
    # In a replacement, $ and the backslash have a meaning of their own.
    origin, folder = (F.regexp_replace(part, r"([\\$])", r"\\$1") for part in (origin, folder))
    md = main
    for level in range(1, 7):
        md = F.regexp_replace(md, rf"(?is)<h{level}\b[^>]*>(.*?)</h{level}>", "\n\n" + "#" * level + " $1\n\n")
    # Attributes come in any order, in either kind of quotes.
    source, alt = (rf"""(?=[^>]*?\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'))""" for name in ("src", "alt"))
    md = F.regexp_replace(md, rf"(?is)<img\b{source}{alt}[^>]*>", "![$3$4]($1$2)")
    md = F.regexp_replace(md, rf"(?is)<img\b{source}[^>]*>", "![]($1$2)")
    md = F.regexp_replace(md, r"(?is)<li\b[^>]*>", "\n- ")
    md = F.regexp_replace(md, r"(?is)</?(p|div|section|br|ul|ol|table|tr)\b[^>]*>", "\n\n")
    md = _unescape(_strip_tags(md))
    # Image links: those without a scheme take the page's, root-relative ones its origin, others its folder.
    md = F.regexp_replace(md, r"\]\(//", F.concat(F.lit("]("), F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*:)", 1),
                                                  F.lit("//")))
    md = F.regexp_replace(md, r"\]\(/(?!/)", F.concat(F.lit("]("), origin, F.lit("/")))
    md = F.regexp_replace(md, r"\]\((?![A-Za-z][A-Za-z0-9+.-]*:|/|#)", F.concat(F.lit("]("), folder))
    md = F.regexp_replace(F.regexp_replace(md, r"[ \t]+\n", "\n"), r"\n{3,}", "\n\n")
    return pages.select("page_id", "url", F.trim(title).alias("title"),
                        F.regexp_replace(md, r"^(?U)\s+|(?U)\s+$", "").alias("markdown"))
