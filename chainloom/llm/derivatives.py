"""Deriving WARC metadata and plain-text records from response records.

Each archived response gives two records. The ``metadata`` record lists the
page's title, language and outlinks and the headers the page was served
with. The ``conversion`` record is the page's text. Both name the response
they come from in WARC-Refers-To and carry its payload digest, so a reader
can go back from a text to the exact capture. Record ids follow from the
response's id: a repeated run makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RECORDS = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "source_headers string, source_digest string, block_digest string, block string, record string"
)
UNSEEN = ("script", "style", "template", "noscript")
# Elements that end a line of text.
BLOCKS = frozenset("address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())

# "*+" never gives back what it took, so an unclosed tag is read once
_tag = re.compile(r"</?([a-zA-Z][a-zA-Z0-9:-]*+)[^<>]*+>")
_closed = {name: re.compile(f"</{name}[^<>]*+>", re.IGNORECASE) for name in UNSEEN}
_href = re.compile(r"""\shref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE)
_lang = re.compile(r"""\slang\s*=\s*["']?([A-Za-z-]+)""", re.IGNORECASE)


def digest(data: str) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode("utf-8", "surrogatepass")).digest()).decode()


def read_page(page: str) -> tuple[str, str, str, list[str]]:
    """Text, title, language and outlinks of an HTML page, in one pass over its tags.

    Text inside scripts, styles and comments is left out. Anything unclosed
    runs to the page's end.
    """
    out, links, title, language, at, named = [], [], "", "", 0, None
    last = page.rfind(">")
    while (start := page.find("<", at)) >= 0:
        out.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = _tag.match(page, start)
        if not tag:  # a doctype, or a plain "<"
            end = page.find(">", start) if start < last and page.startswith("<!", start) else -1
            if end < 0:
                out.append("<")
            at = max(end, start) + 1
            continue
        name, at, opens = tag[1].lower(), tag.end(), page[start + 1] != "/"
        if opens and name in UNSEEN:
            end = _closed[name].search(page, at)
            at = end.end() if end else len(page)
        elif opens and name == "a" and (link := _href.search(tag[0])):
            links.append(html.unescape(link[1]))
        elif opens and name == "html" and (found := _lang.search(tag[0])):
            language = found[1]
        elif name == "title":
            if opens:
                named = len(out)
            elif named is not None and not title:
                title = " ".join(html.unescape("".join(out[named:])).split())
        if name in BLOCKS:
            out.append("\n")
    out.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(out)).split("\n"))
    return "\n".join(filter(None, lines)), title, language, links


def _record(kind: str, content_type: str, block: str, source: dict[str, str]) -> tuple:
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['record_id'] + ' ' + kind)}>"
    own = digest(block)
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": source["record_id"], "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["date"], "WARC-Source-Payload-Digest": source["payload_digest"], "WARC-Block-Digest": own, "Content-Type": content_type, "Content-Length": str(len(block.encode("utf-8", "surrogatepass"))),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return (name, kind, source["record_id"], source["target_uri"], source["date"], content_type, source["http_headers"], source["payload_digest"], own, block, f"WARC/1.1\r\n{head}\r\n{block}\r\n\r\n")


def derive(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response.

    ``responses`` has string columns ``record_id``, ``target_uri``, ``date``,
    ``http_headers``, ``payload`` and ``payload_digest``; others are not read.
    ``record`` is the whole derived record as it stands in a WARC file, the
    other columns are its parts. Nulls count as empty; a missing digest is
    computed from the payload. Repeated responses give repeated records, an
    empty table an empty result.
    """
    columns = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]

    def derived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source in batch.fillna("").to_dict("records"):
                source["payload_digest"] = source["payload_digest"] or digest(source["payload"])
                text, title, language, links = read_page(source["payload"])
                served = [line for line in source["http_headers"].splitlines() if ":" in line]
                facts = [("title", title), ("language", language), ("source-payload-digest", source["payload_digest"]), *(("outlink", x) for x in links)]
                about = "".join(f"{k}: {v}\r\n" for k, v in facts if v) + "".join(f"http-{line.strip()}\r\n" for line in served)
                rows += [_record("metadata", "application/warc-fields", about, source), _record("conversion", "text/plain; charset=utf-8", text, source)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    return responses.select(columns).mapInPandas(derived, RECORDS)
