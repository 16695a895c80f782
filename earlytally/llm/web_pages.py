"""Parse a captured HTTP response, decode its body, and extract the text from its HTML."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

from earlytally.llm.warc_files import fields_to_dict, parse_fields

# A body that exceeds this size is treated as a decompression bomb and reported as unreadable.
MAX_DECOMPRESSED_BYTES = 256 << 20

# Block-level elements start a new line; table cells and options are only separated by a space.
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table "
    "tr ul"
)
_TAG_SEPARATORS = dict.fromkeys(_BLOCK_TAGS.split(), "\n") | dict.fromkeys(
    ("td", "th", "option"), " "
)

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.I)
# As in a browser, unclosed markup extends to the end of the input. No branch can fail after a long
# scan and backtrack, so matching runs in linear time.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         | (?P<raw>script|style|template|noscript|title)(?![\w-])[^>]*+>?
           (?P<content>.*?)(?:</(?P=raw)[^>]*+>?|\Z)
         | /?(?P<tag>[a-z][^\s/>]*+)(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>?
         | [!?][^>]*+>?)""",
    re.I | re.S | re.X,
)


class Response(NamedTuple):
    """A raw captured HTTP response."""

    status: int
    fields: list[tuple[str, str]]
    payload: bytes


class Page(NamedTuple):
    """The visible text, title and links of a page."""

    text: str
    title: str | None = None
    links: tuple[str, ...] = ()


def parse_response(block: bytes) -> Response | None:
    """Parse a block as an HTTP response, or return None if it is not one."""
    status_match = _STATUS_LINE.match(block)
    if status_match is None:
        return None
    header_end, payload_start = _HEADER_END.search(block).span()
    fields = parse_fields(block[:header_end].decode("latin-1"))
    return Response(int(status_match[1]), fields, block[payload_start:])


def extract_page(response: Response) -> Page | None:
    """Extract the page from a successful HTML or plain-text response; otherwise return None.

    Raises ValueError if the body cannot be decompressed.
    """
    fields = fields_to_dict(response.fields)
    content_type = fields.get("content-type", "text/html").lower()
    is_plain_text = content_type.startswith("text/plain")
    if response.status // 100 != 2 or not (is_plain_text or "html" in content_type):
        return None
    body = response.payload
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _dechunk_body(body)
    text = _decode_body(
        _decompress_body(body, fields.get("content-encoding", "").lower()), content_type
    )
    return Page(text) if is_plain_text else parse_html(text)


def parse_html(markup: str) -> Page:
    """Extract the title, links and visible text (one line per block, whitespace collapsed)."""
    titles, links = [], []

    def replace_markup(match: re.Match) -> str:
        if tag := match["tag"]:
            tag = tag.lower()
            if tag == "a" and (href_match := _HREF.search(match[0])):
                links.append(href_match[href_match.lastindex].replace("&amp;", "&"))
            return _TAG_SEPARATORS.get(tag, "")
        if match["raw"] and match["raw"].lower() == "title":
            titles.append(" ".join(html.unescape(match["content"]).split()))
        return ""

    visible_text = html.unescape(_MARKUP.sub(replace_markup, markup.replace("\n", " ")))
    lines = (" ".join(line.split()) for line in visible_text.split("\n") if line)
    return Page("\n".join(filter(None, lines)), next(iter(titles), None), tuple(links))


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers dechunk the body but keep the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        size = int(chunk_header[1], 16)
        offset = min(chunk_header.end() + size, len(body)) if size else len(body)
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(wbits)
            try:
                decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return decompressed
    raise ValueError(f"cannot unpack a body in the encoding {encoding}")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the BOM, then the Content-Type charset, then the in-page charset, then UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1].decode(), "replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
