"""Column expressions that parse application-log and web access-log lines.

Everything here is a native Spark expression, so parsing stays inside
whole-stage code generation and runs where the data is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An application-log record: a 19-character local time, one space, then an
# upper-case level word; the rest of the line is the message.
APP_LOG_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+)"
APP_LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Known search engines of the access log: host -> query parameter that holds
# the search keyword.
SEARCH_ENGINES = {
    "www.findwell.example": "q",
    "search.lookfar.example": "p",
    "www.quickseek.example": "q",
    "www.deepdig.example": "wd",
    "www.sogood.example": "query",
}


def app_log_time(value: Column) -> Column:
    """Event time of an application-log line, or null when it does not parse.

    The time must be a real calendar time written exactly as
    ``yyyy-MM-dd HH:mm:ss`` and be followed by one space and a level word.
    """
    text = F.regexp_extract(value, APP_LOG_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(APP_LOG_TIME_FORMAT)))


def app_log_level(value: Column) -> Column:
    """The upper-case level word after the time ('' when the line does not match)."""
    return F.regexp_extract(value, APP_LOG_PATTERN, 2)


def quote_fields(line: Column) -> Column:
    """The line split on double quotes; missing fields read as null via ``get``."""
    return F.split(line, '"')


def tokens(text: Column) -> Column:
    """Non-empty space-separated tokens of a text."""
    return F.filter(F.split(text, " "), lambda t: t != "")


def client_ip(line: Column) -> Column:
    """Text before the first space (the whole line if it has none)."""
    return F.substring_index(line, " ", 1)


def log_time(line: Column) -> Column:
    """The bracketed ``[yyyy-MM-dd HH:mm:ss]`` time of an access-log line."""
    text = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    return F.try_to_timestamp(text, F.lit(APP_LOG_TIME_FORMAT))


def request_path(line: Column) -> Column:
    """Second token of the quoted request field (query string kept)."""
    return F.get(tokens(F.get(quote_fields(line), 1)), 1)


def referrer(line: Column) -> Column:
    return F.get(quote_fields(line), 3)


def agent(line: Column) -> Column:
    return F.get(quote_fields(line), 5)


def referrer_host(ref: Column) -> Column:
    """Third '/'-separated piece of a referrer URL, compared as stored."""
    return F.get(F.split(ref, "/"), 2)


def engines_map(engines: dict[str, str] | None = None) -> Column:
    engines = engines or SEARCH_ENGINES
    pairs = []
    for host, param in engines.items():
        pairs += [F.lit(host), F.lit(param)]
    return F.create_map(*pairs)


def search_engine(ref: Column, engines: dict[str, str] | None = None) -> Column:
    """The referrer host when it is exactly a known engine, else null."""
    host = referrer_host(ref)
    return F.when(F.try_element_at(engines_map(engines), host).isNotNull(), host)


def search_keyword(ref: Column, engines: dict[str, str] | None = None) -> Column:
    """Undecoded search keyword of an engine referral ('' when there is none).

    From the text after the first '?', split on '&', the first piece that
    starts with the engine's parameter and '='; its value runs to the next '='
    or the end.  Null when the referrer is not a known engine.
    """
    param = F.try_element_at(engines_map(engines), referrer_host(ref))
    query = F.when(F.instr(ref, "?") > 0, F.substr(ref, F.instr(ref, "?") + 1))
    prefix = F.concat(param, F.lit("="))
    pieces = F.split(query, "&")
    first = F.get(F.filter(pieces, lambda p: F.startswith(p, prefix)), 0)
    value = F.substring_index(F.substr(first, F.length(prefix) + 1), "=", 1)
    keyword = F.coalesce(value, F.lit(""))
    return F.when(param.isNotNull(), keyword)


def device_class(agent_text: Column) -> Column:
    """Android, else iPhone, else Default, by case-sensitive substring."""
    return (F.when(agent_text.isNull(), F.lit(None))
            .when(agent_text.contains("Android"), "Android")
            .when(agent_text.contains("iPhone"), "iPhone")
            .otherwise("Default"))
