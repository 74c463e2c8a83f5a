"""Personal data in texts, also when written in disguise.

Plain identifiers are found by exact patterns. For disguised ones, transducers rewrite the text: letters and
digits that only look Latin, invisible characters, spelled-out digits, and "at" and "dot" in words. Each
character of the rewritten text knows where it came from, so what the patterns find there is mapped
back to the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeload.llm import spans
from lakeload.llm.spans import Span

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> list[Span]:
    """Addresses, found from their @ signs: what stands before one can be long without being read twice."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """E-mail and IPv4 addresses, card numbers and international phone numbers."""
    found = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


# Cyrillic and Greek letters that look like Latin ones, each above its lookalike.
LOOKALIKES = dict(zip(
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXoav", strict=True))

# English number words.
NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_HIDDEN = "\u00ad\u200b-\u200f\u2060\ufeff"
_FOREIGN = f"[{''.join(LOOKALIKES)}！-～\U0001d400-\U0001d7ff{_HIDDEN}]"
_NUMBER = f"(?:{'|'.join(NUMBERS)})"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
# Last parts of domains: after a plain "at", which prose has as well, only these make an address.
_ENDINGS = "|".join("""
com org net edu gov mil int info biz name pro mobi jobs coop aero travel asia cat tel museum app dev tech online site store
shop blog cloud xyz club live email mail news space website world agency digital design media network company solutions
services systems software group team global center academy school university institute foundation health care bank finance
law legal consulting studio art music video photo photos games wiki page link click top vip icu fun life today one zone
ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci
ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn
gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc
li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz
om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz
tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
""".split())
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|\s+dot\s+)"
_LABEL = "[A-Za-z0-9-]+"
# Not "at the dot in it"; nor "at home.It was", where a sentence starts; nor "at com.site.app.run(", which is code.
_HOST = (rf"(?!(?:the|an?|this|that|each|every|its|his|her|my|your|our|their)\s+dot\s){_LABEL}(?:(?:{_DOT}|\.){_LABEL})*"
         rf"(?:{_DOT}|\.)(?-i:(?![A-Z][a-z]))(?:{_ENDINGS})(?![A-Za-z0-9_(-]|(?:{_DOT}|\.){_LABEL})")
_RULES = re.compile(
    rf"(?P<char>{_FOREIGN})"
    rf"|(?P<at>{_OPEN}(?:at|@){_CLOSE}|\s+at\s+(?={_HOST}))"
    rf"|(?P<dot>(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_NUMBER}\b))"
    rf"|\b(?P<number>{_NUMBER})\b(?P<gap>[\s,-]+(?={_NUMBER}\b))?",
    re.I,
)


def _rewritten(m: re.Match) -> str:
    if m["char"]:
        c = m["char"]
        return LOOKALIKES.get(c) or ("" if re.match(f"[{_HIDDEN}]", c) else unicodedata.normalize("NFKC", c))
    if m["number"]:
        return NUMBERS[m["number"].lower()]
    return "@" if m["at"] else "." if m["dot"] else "+"


def undisguised(text: str) -> tuple[str, Callable[[int], tuple[int, int]]]:
    """The text without disguises, and a function from the place of a character in it to the start and end of
    its source."""
    parts, at, size = [], 0, 0
    places, sources = [0], [(0, 0)]  # where a part starts, and its source: a stretch kept as it is has no end
    for m in _RULES.finditer(text):
        start, end = m.span()
        new = _rewritten(m)
        parts += [text[at:start], new]
        size += start - at
        places += [size, size + len(new)]
        sources += [(start, m.end("number") if m["number"] else end), (end, 0)]
        size, at = size + len(new), end
    parts.append(text[at:])

    def source(place: int) -> tuple[int, int]:
        part = bisect_right(places, place) - 1
        start, end = sources[part]
        return (start, end) if end else (start + place - places[part], start + place - places[part] + 1)

    return "".join(parts), source


def identifiers(text: str) -> list[dict]:
    """All personal data in a text: plain identifiers, and disguised ones that no plain one covers."""
    plain = plain_identifiers(text)
    hidden = []
    clear, source = undisguised(text)
    if clear != text:
        for kind, a, b in plain_identifiers(clear):
            start, end = source(a)[0], source(b - 1)[1]
            if not any(k == kind and s <= start and end <= e for k, s, e in plain):
                hidden.append((kind, start, end))
    return spans.in_order(plain, hidden, KINDS)


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` without the text, with a column ``name`` of all personal data in it. Null and empty texts
    have none; repeated rows are each searched; a column of that name is replaced."""
    return spans.find(docs, lambda: identifiers, text, name)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind, as in ``<email>``."""
    found = find_personal_data(docs.withColumn("_text", docs[text]), "_text", "_spans")
    return found.withColumn(text, spans.masked(text, "_spans")).select(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: counts and digest of the plain
    identifiers, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select("doc_id", *(spans.count("spans", k).alias(f"n_{k}") for k in KINDS),
                        spans.exact_digest("spans").alias("base_sha256"), spans.written("spans").alias("spans"))
