"""Normal forms of click text fields used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, or a run of it inside the text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def strip_space(text: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def event_name(event: Column) -> Column:
    """Event type trimmed of white space and lower-cased ('Click ' is 'click')."""
    return F.lower(strip_space(event))


def country_code(country: Column) -> Column:
    """Country trimmed and upper-cased ('de' is 'DE'); null stays null."""
    return F.upper(strip_space(country))


def nfc(text: Column) -> Column:
    """Unicode NFC normal form, computed on the JVM with ICU4J (which Spark
    ships for collations): ``Normalizer.compose(text, false)`` is NFC."""
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def search_normal_form(query: Column, unicode: bool = True) -> Column:
    """Unicode NFC, lower-cased, white-space runs made one space, trimmed.
    With ``unicode=False`` the NFC step is skipped; use it only for ASCII
    text, which NFC leaves unchanged."""
    lowered = F.lower(nfc(query) if unicode else query)
    return strip_space(F.regexp_replace(lowered, _SPACE_RUN, " "))


def page_of(url: Column) -> Column:
    """The URL up to, not including, its first '?'."""
    return F.substring_index(url, "?", 1)


def _host_text(url: Column) -> Column:
    """Lower-cased text between the first '://' and the next '/', '?', '#'
    or the end; null without '://'."""
    at = F.instr(url, "://")
    host = F.regexp_extract(url.substr(at + F.lit(3), F.length(url)), r"^([^/?#]*)", 1)
    return F.when(at > 0, F.lower(host))


def referrer_host(referrer: Column) -> Column:
    """The referrer's host. A null or empty referrer, or one without '://',
    gives '(none)'."""
    return F.coalesce(_host_text(referrer), F.lit("(none)"))


def url_host(url: Column) -> Column:
    """The URL's host, null if it has none."""
    return F.nullif(_host_text(url), F.lit(""))
