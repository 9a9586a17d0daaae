"""Column expressions over N-Triples terms.

Everything here is a built-in Spark expression (string tests, Java regular
expressions), so it stays inside whole-stage code generation.  The grammar is the
line-based N-Triples grammar with the usual simplifications used by dump tools:

* IRI: ``<``, characters other than ``<``, ``>`` and white space, ``>``.
* Blank node: ``_:`` and non-white-space characters; as an object it holds no
  ``#`` and does not end in ``.`` (so the closing dot is not swallowed).
* Literal: a double quote, characters in which a backslash escapes the next one,
  a closing double quote, then optionally ``@`` and a language tag of letters,
  digits and hyphens, or ``^^`` and a datatype IRI.

Possessive quantifiers keep literal matching linear and free of deep recursion
in the JVM, even for literals of hundreds of thousands of characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Building blocks of the term grammar (Java regular-expression syntax).
IRI_RE = r"<[^<>\s]*+>"
BLANK_RE = r"_:\S+"
BLANK_OBJECT_RE = r"_:[^\s#]*[^\s#.]"
LITERAL_RE = r'"(?:[^"\\]++|\\.)*+"(?:@[A-Za-z0-9-]++|\^\^<[^<>\s]*+>)?'
LANG_LITERAL_RE = r'"(?:[^"\\]++|\\.)*+"@([A-Za-z0-9-]++)'
LANG_LITERAL_PARTS_RE = r'"((?:[^"\\]++|\\.)*+)"@([A-Za-z0-9-]++)'
TYPED_LITERAL_RE = r'"(?:[^"\\]++|\\.)*+"\^\^(<[^<>\s]*+>)'

# One N-Triples line: three captured terms, the closing dot and an optional comment.
TRIPLE_LINE_RE = (
    r"(?s)^[ \t]*(" + IRI_RE + "|" + BLANK_RE + r")"
    r"[ \t]*(" + IRI_RE + r")"
    r"[ \t]*(" + IRI_RE + "|" + BLANK_OBJECT_RE + "|" + LITERAL_RE + r")"
    r"[ \t]*\.[ \t]*(?:#.*)?\z"
)
COMMENT_LINE_RE = r"^\s*#"
BLANK_LINE_RE = r"^\s*\z"

# Whole-term tests, used to validate terms of a triple table.  "\z" is the very end; "$" would
# also match before a final line break.
IRI_TERM_RE = "(?s)^" + IRI_RE + r"\z"
SUBJECT_TERM_RE = "(?s)^(?:" + IRI_RE + "|" + BLANK_RE + r")\z"
OBJECT_TERM_RE = "(?s)^(?:" + IRI_RE + "|" + BLANK_OBJECT_RE + "|" + LITERAL_RE + r")\z"

#: Two escapes that stand for one character beyond U+FFFF.
SURROGATE_PAIR_RE = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"

# The W3C and schema.org predicates that name or describe a resource.
LABEL_PREDICATES = (
    "<http://www.w3.org/2000/01/rdf-schema#label>",
    "<http://www.w3.org/2004/02/skos/core#prefLabel>",
    "<http://www.w3.org/2004/02/skos/core#altLabel>",
    "<http://schema.org/name>",
    "<http://schema.org/description>",
)
RDFS_LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iri(c: Column | str, prefix: str = "") -> Column:
    """True when the term starts with ``<`` + prefix (the whole IRI test of dump tools)."""
    return col_(c).startswith("<" + prefix.lstrip("<"))


def is_blank(c: Column | str) -> Column:
    return col_(c).startswith("_:")


def is_node(c: Column | str) -> Column:
    """IRIs and blank nodes: terms that can be the subject of further triples."""
    return is_iri(c) | is_blank(c)


def lang_tag(c: Column | str) -> Column:
    """Language tag as written, or null when the term is not a language-tagged literal."""
    tag = F.regexp_extract(col_(c), "(?s)^" + LANG_LITERAL_RE + r"\z", 1)
    return F.when(tag != "", tag)


def datatype_iri(c: Column | str) -> Column:
    """Datatype IRI (with brackets) of a typed literal, else null."""
    dt = F.regexp_extract(col_(c), "(?s)^" + TYPED_LITERAL_RE + r"\z", 1)
    return F.when(dt != "", dt)


def literal_body(c: Column | str) -> Column:
    """The still-escaped text between the quotes of a literal, else null."""
    body = F.regexp_extract(col_(c), r'(?s)^"((?:[^"\\]++|\\.)*+)"', 1)
    return F.when(col_(c).startswith('"'), body)


def decode_escapes(c: Column | str) -> Column:
    r"""Decode N-Triples string escapes: \t \b \n \r \f \" \' \\ and \uXXXX, \UXXXXXXXX.

    Each escape is decoded exactly once, left to right, so ``\\n`` stays a backslash
    followed by ``n``.  Two escapes that make one character together (a surrogate pair) are
    decoded as one.  Built from higher-order array functions, so it runs in the JVM.
    """
    tokens = F.regexp_extract_all(
        col_(c), F.lit(r"(?s)" + SURROGATE_PAIR_RE + r"|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\[tbnrf\"'\\]|\\|[^\\]++"), 0
    )

    def decode_token(tok: Column) -> Column:
        esc = F.substring(tok, 2, 1)
        high, low = (F.conv(F.substring(tok, at, 4), 16, 10).cast("bigint") for at in (3, 9))
        joined = F.hex((high - 0xD800) * 0x400 + (low - 0xDC00) + 0x10000)
        digits = F.when(tok.rlike(f"^{SURROGATE_PAIR_RE}"), joined).otherwise(F.substring(tok, 3, 8))
        code_point = F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
        return (
            F.when(~tok.startswith("\\") | (F.length(tok) == 1), tok)
            .when(esc == "t", F.lit("\t"))
            .when(esc == "b", F.lit("\b"))
            .when(esc == "n", F.lit("\n"))
            .when(esc == "r", F.lit("\r"))
            .when(esc == "f", F.lit("\f"))
            .when(esc.isin("u", "U"), code_point)
            .otherwise(esc)
        )

    return F.array_join(F.transform(tokens, decode_token), "")


def iri_host(c: Column | str) -> Column:
    """Characters after the first ``://`` up to the next ``/`` or ``>``; null without ``://``."""
    term = col_(c)
    host = F.regexp_extract(term, r"(?s)^.*?://([^/>]*)", 1)
    return F.when(F.instr(term, "://") > 0, host)


def term_kind(c: Column | str, internal_prefix: str) -> Column:
    """Kind of a term: null, internal_iri, external_iri, blank, literal or other."""
    t = col_(c)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(is_iri(t, internal_prefix), F.lit("internal_iri"))
        .when(t.startswith("<"), F.lit("external_iri"))
        .when(t.startswith("_:"), F.lit("blank"))
        .when(t.startswith('"'), F.lit("literal"))
        .otherwise(F.lit("other"))
    )


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters A to Z only, leaving every other character unchanged."""
    return F.translate(col_(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
