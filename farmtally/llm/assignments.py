"""A lexer for assignments in source code and configuration.

Documents mix prose with snippets in unknown languages, and quotes in prose may be unbalanced. Instead of parsing a
document as one program, the lexer starts at each assignment operator and scans backwards for the name and forwards
for the value.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import regex

# Whitespace before a value that has no operator, unless followed by a flag or another assignment.
_GAP = r"[ \t]+(?![-=:\s]|[\w.-]+[=:][^=\s])"
_OPERATOR = re.compile(
    rf"""  :[ \t]*(?:str|bytes|[Ss]tring|&(?:'static[ ])?str|(?:Optional|Final)\[str\]|Final)[ \t]*=  # a typed name
        | := | => | \+= | \?= | <-
        | =(?<![=!<>]=)(?!=)                     # but no comparison
        | :(?<!::)(?!:|//)                       # YAML, JSON and headers, but no URL
        | ://[^\s:/@]*:(?P<in_url>[^\s/@"']+)@   # scheme://user:value@host
        | \((?=["'])                             # setName("value")
        | ,(?<=["'],)(?=[ \t]*["'])              # define("name", "value")
        | >(?=[^<>\n]+</)                        # <name>value</name>
        | \#define[ \t]+(\w+){_GAP}              # these three are followed by the name, and then the value
        | ENV(?<!\SENV)[ \t]+(\w+){_GAP}
        | --(?<!\S--)(\w[\w-]*){_GAP}
    """,
    re.VERBOSE,
)
_NAME = r"(?P<name>[^\W\d][\w.-]*)"
# Assignment target patterns, keyed by the operator's first character and matched backwards from the operator.
_TARGETS = {
    "(": regex.compile(
        r"(?r)\b(?P<name>(?:[Ss]et|[Ww]ith)\w+)|\.(?P<name>[a-z][A-Za-z]*)"
    ),
    ",": regex.compile(rf"""(?r)\([ \t]*["']{_NAME}["']"""),
    ">": regex.compile(rf"(?r)<{_NAME}(?: [^<>]*)?"),
}
_USUAL_TARGET = regex.compile(
    rf"""(?r)(?:name|key)["']?[ \t]*[:=][ \t]*["']?{_NAME}["']?,?\s+["']?value["']?[ \t]*"""
    rf"""|variable "{_NAME}" \{{[^{{}}]*\sdefault[ \t]*"""
    rf"""|{_NAME}(?: string|\[\d*\])[ \t]*|{_NAME}["'\]]*[ \t]*"""
)
_MAX_TARGET_CHARS = 200

# Patterns for both sides of a multiple assignment, and for a list of strings assigned to a single name.
_MULTIPLE_NAMES = regex.compile(
    rf"(?rm)^[ \t]*(?:(?:const|let|local|my|var) )?[(\[]?(?:\$?{_NAME}, *)+\$?{_NAME}[)\]]?[ \t]*"
)
_ITEM = r"""(?P<value>"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[\w.$]++(?:\([^()\n]*+\))?)"""
_MULTIPLE_VALUES = regex.compile(
    rf"(?m)[ \t]*+[(\[]?{_ITEM}(?:, *+{_ITEM})++[)\]]?[ \t\r]*+(?:$|[;#]|//)"
)
_STRING_LIST = regex.compile(
    r"""[ \t]*+\[(?:\s*+(?P<value>"[^"\[\n]*+"|'[^'\[\n]*+')\s*+(?:,|(?=\])))++\s*+\]"""
)

_STRING = regex.compile(
    r'''[rbfuRBFU$@]{0,2}(?|"""((?s:.*?))"""|\'\'\'((?s:.*?))\'\'\''''
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`]*+)`)"""
)
_BLOCK_SCALAR = regex.compile(
    r"[|>][+-]?[ \t]*\r?\n(?P<indent>[ \t]++)(?P<lines>.*+(?:\n(?P=indent).*+)*+)"
)
_CALL = regex.compile(
    r"(?P<function>[A-Za-z_$][\w.]*+)(?:\((?:(?P<arguments>[^()\n]*+)\))?|\[[^\[\]\n]*+\])"
)
_LOOKUP_WORDS = ("env", "fetch", "get")
# Functions and methods that only convert their operand to another representation.
_CONVERSION = r"(?:new )?(?:str|bytes|String|SecretStr|String::from|Buffer\.from|\[\]byte|atob|(?:base64\.)?b64decode)"
_CONVERTING_METHODS = frozenset(
    "decode encode getBytes strip to_string toCharArray toString trim".split()
)
_VARIABLE = regex.compile(rf"[$*]?(?>{_NAME})(?=[\s,;)\]}}+|?]|$)")
_UNQUOTED_VALUE = regex.compile(r"""(?:(?![?&]\w+=)[^\s,;"'`<>])++""")
_VALUE_PREFIX = regex.compile(
    rf"[ \t]*+(?:&(?P<anchor>[\w-]++)[ \t]++|(?:{_CONVERSION})?\(\s*+|(?:Basic|Bearer) "
    r"""|\\?\r?\n[ \t]++(?=(?:"[^"\n]++"|'[^'\n]++')(?![ \t]*:)))?"""
)
_JOINER = regex.compile(
    r"""\s*+(?:\+|\.\.?(?=\s*[$"'])|\|\||\?\?|or\b)\s*+| if [^\n]{1,80}? else |[ \t]*+(?:\\\r?\n\s*+)?(?=["'])"""
)
_JOINER_IN_BRACKETS = regex.compile(rf"""{_JOINER.pattern}|\s++(?=["'])""")
_PLACEHOLDER = regex.compile(
    r"\$?\{\{? ?(?P<name>[A-Za-z_][\w.]*+) ?\}\}?|\$(?P<name>[A-Za-z_]\w*+)|%(?P<name>\w++)%"
)
_QUOTED = regex.compile(r"""(?|"([^"]*+)"|'([^']*+)')""")


@dataclass
class Assignment:
    """A target name, the spans of the literals in its value, and the indices of earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    is_quoted: bool = False


def find_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text`` in order, resolving each variable reference to its most recent assignment."""
    assignments: list[Assignment] = []
    constants: dict[str, int] = {}
    resume_pos = block_end = 0
    for operator in _OPERATOR.finditer(text):
        if operator["in_url"]:
            assignments.append(Assignment("password"))
            _ValueParser(text, constants, assignments[-1], block_end).add_literal(
                *operator.span("in_url"), is_quoted=True
            )
        elif operator.start() >= resume_pos:
            bindings, ends = {}, []
            for name, start in _find_targets(text, operator):
                parser = _ValueParser(text, constants, Assignment(name), block_end)
                if operator[0] == "+=":
                    parser.use_constant(name)
                prefix = _VALUE_PREFIX.match(text, start)
                ends.append(
                    parser.read(
                        prefix.end(),
                        _JOINER_IN_BRACKETS if "(" in prefix[0] else _JOINER,
                    )
                )
                bindings |= dict.fromkeys(
                    filter(None, (name, prefix["anchor"])), len(assignments)
                )
                assignments.append(parser.assignment)
                block_end = parser.block_end
            # A statement evaluates all its values before binding any name.
            constants |= bindings
            resume_pos = min(ends, default=resume_pos)
    return assignments


def _find_targets(text: str, operator: re.Match) -> list[tuple[str, int]]:
    """Return each name that an operator binds, with the start offset of its value."""
    if operator.lastindex:
        return [(operator[operator.lastindex], operator.end())]
    before = (text, max(0, operator.start() - _MAX_TARGET_CHARS), operator.start())
    after = (text, operator.end())
    if operator[0] in ("=", ":=") and (names := _MULTIPLE_NAMES.match(*before)):
        values = _MULTIPLE_VALUES.match(*after)
        if values and len(values.starts("value")) == len(names.captures("name")):
            return list(zip(reversed(names.captures("name")), values.starts("value")))
    if not (target := _TARGETS.get(operator[0][0], _USUAL_TARGET).match(*before)):
        return []
    list_match = _STRING_LIST.match(*after)
    return [
        (target["name"], start)
        for start in (list_match.starts("value") if list_match else [operator.end()])
    ]


@dataclass
class _ValueParser:
    text: str
    constants: dict[str, int]
    assignment: Assignment
    # End offset of the last block scalar. Another block scalar cannot start inside it.
    block_end: int

    def read(self, start: int, joiner: "regex.Pattern") -> int:
        """Parse a sequence of joined terms or one unquoted value, and return the offset to resume scanning from.

        A single string is rescanned because it may contain nested assignments, as in a connection string.
        """
        ends = list(self._read_terms(start, joiner))
        if not ends and (unquoted := _UNQUOTED_VALUE.match(self.text, start)):
            self.add_literal(start, start + len(unquoted[0].rstrip(".)]")))
            return unquoted.end()
        return ends[-2] if len(ends) > 1 else start

    def use_constant(self, name: str) -> bool:
        """Record a reference to a constant and return whether it resolved. ``self.salt`` falls back to ``salt``."""
        source = self.constants.get(name, self.constants.get(name.rpartition(".")[2]))
        if source is not None:
            self.assignment.sources.append(source)
        return source is not None

    def _read_terms(self, pos: int, joiner: "regex.Pattern") -> Iterator[int]:
        while (end := self._read_term(pos)) is not None:
            yield end
            if not (joiner_match := joiner.match(self.text, end)):
                return
            pos = joiner_match.end()

    def _read_term(self, pos: int) -> int | None:
        if term := _STRING.match(self.text, pos):
            self.add_literal(*term.span(1), is_quoted=True)
        elif pos >= self.block_end and (term := _BLOCK_SCALAR.match(self.text, pos)):
            self.add_literal(*term.span("lines"), is_quoted=True)
            self.block_end = term.end()
        elif term := _CALL.match(self.text, pos):
            operand, _, method = term["function"].rpartition(".")
            if method in _CONVERTING_METHODS:
                self.use_constant(operand)
            # In a lookup such as getenv("NAME", "default"), only the default is a value.
            if term["arguments"] and any(
                word in term["function"].lower() for word in _LOOKUP_WORDS
            ):
                for default in list(
                    _QUOTED.finditer(self.text, *term.span("arguments"))
                )[1:]:
                    self.add_literal(*default.span(1), is_quoted=True)
        elif not (
            (term := _VARIABLE.match(self.text, pos))
            and self.use_constant(term["name"])
        ):
            return None
        return term.end()

    def add_literal(self, start: int, end: int, is_quoted: bool = False) -> None:
        """Record literal spans, excluding placeholders. An embedded ``$word`` is literal unless it names a constant."""
        self.assignment.is_quoted |= is_quoted
        full_span = (start, end)
        for placeholder in _PLACEHOLDER.finditer(self.text, start, end):
            if (
                self.use_constant(placeholder["name"])
                or "{" in placeholder[0]
                or placeholder.span() == full_span
            ):
                if start < placeholder.start():
                    self.assignment.literals.append((start, placeholder.start()))
                start = placeholder.end()
        if start < end:
            self.assignment.literals.append((start, end))
