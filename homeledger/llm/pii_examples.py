"""Generate synthetic PII training passages for an unannotated corpus.

Synthetic PII and hard negatives (harmless numbers and titles that resemble PII) are inserted into
text snippets from the corpus. All values are randomly generated, not taken from real people.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from homeledger.llm.span_model import Span

# Candidate values for each placeholder. "<9:4>" expands to four samples from "9".
_PLACEHOLDER_VALUES = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "a": string.ascii_lowercase,
    "hex": "0123456789abcdef",
    "key": string.ascii_letters + string.digits * 3,
    "KEY": string.ascii_uppercase + string.digits * 2,
    "n": [str(number) for number in range(1, 31)],
    "byte": [str(number) for number in [*range(10)] * 8 + [*range(256)]],
    "year": [str(year) for year in range(1950, 2030)],
    # Given names that are common in various languages.
    "given": """Adam Ahmed Aisha Alexander Ali Alice Ana Andrea Andrew Angela Anna Anne Antonio
                Barbara Ben Brian Carlos Carmen Catherine Charles Chen Christine Christopher Claire
                Daniel David Diego Dmitri Elena Elizabeth Emily Emma Eric Eva Fatima Francesco Frank
                George Giulia Hannah Hans Helen Henry Hiroshi Ibrahim Isabel Ivan Jack James Jan
                Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Kevin Klaus Laura Linda
                Lisa Lucas Luis Made Marco Maria Marie Mark Martin Mary Matthew Michael Miguel
                Mohammed Natalia Nicolas Olga Oliver Omar Patricia Paul Pedro Peter Pierre Priya
                Rachel Rahul Richard Robert Sarah Simon Sofia Sophie Stefan Steven Susan Thomas
                Wayan Wei William Yuki""".split(),
    "street": "Street Avenue Road Lane Drive Boulevard Way Court Place St Ave Rd".split(),
    "body": "Foundation University Company Group Institute Station Park Museum Council".split(),
    "domain": "com org net de fr es io co.uk".split(),
}
# Value templates and possible context prefixes for each entity kind.
_ENTITY_TEMPLATES = {
    "email": (
        [
            "<a:5>@<a:6>.<domain>",
            "<a:4>.<a:6>@<a:5>.<a:7>.<domain>",
            "<a:6>.<9:2>@<a:4><9>.<a:7>.<domain>",
            "<a:6><9:2> @ <a:6>.<domain>",
            "<a:5> @ <a:6> . <domain>",
        ],
        ["", "", "email: ", "write to "],
    ),
    "ip": (["<byte>.<byte>.<byte>.<byte>"], ["", "", "IP ", "from "]),
    "card": (
        [
            "<9:16>",
            "<9:16>",
            "<9:15>",
            "<9:4> <9:4> <9:4> <9:4>",
            "<9:4>-<9:4>-<9:4>-<9:4>",
        ],
        ["", "", "card ", "account number: "],
    ),
    "phone": (
        [
            "+<9> (<9:3>) <9:3>-<9:4>",
            "+<9:2> <9:2> <9:4> <9:4>",
            "(<9:3>) <9:3>-<9:4>",
            "<9:3>-<9:3>-<9:4>",
            "<9:3>.<9:3>.<9:4>",
            "0<9> <9:2> <9:2> <9:2> <9:2>",
            "0<9:3>-<9:4>-<9:4>",
        ],
        ["", "", "call ", "Tel: ", "phone "],
    ),
    "ssn": (["<9:3>-<9:2>-<9:4>"], ["", "SSN: ", "social security number "]),
    "secret": (
        [
            "<hex:40>",
            "<hex:32>",
            "<key:28>",
            "AKIA<KEY:16>",
            "ghp_<key:36>",
            "sk-<key:32>",
        ],
        ['token = "', 'api_key = "', "secret: ", "password=", "Bearer ", "key "],
    ),
    "name": (
        ["<given> <A><a:6>", "<given> <A><a:4>", "<given> <A><a:5> <A><a:7>"],
        ["", "", "by ", "Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Dear ", "my name is "],
    ),
    "address": (
        [
            "<n> <A><a:5> <street>",
            "<9:3> <A><a:4> <street>",
            "<9:4> <A><a:4> <A><a:5> <street>",
        ],
        ["", "at ", "Address: "],
    ),
}
_TITLES = ["Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. "]
_PERSON_VERBS = [
    " said",
    " says",
    " told",
    " wrote",
    " asked",
    " met",
    " lives",
    " died",
]
# Entities identifiable only by a prefix or a suffix (after "|"), and ones that need no context.
_EXTRA_ENTITY_TEMPLATES = [
    ("name", ["<A><a:5> <A><a:6>"], [*_TITLES, "Dear ", "my name is "]),
    (
        "name",
        ["<A><a:5> <A><a:6>", "<A><a:4> <A><a:11>"],
        ["I am ", "Regards, ", "Name: ", "met "],
    ),
    ("name", ["<A><a:5> <A><a:6>|" + verb for verb in _PERSON_VERBS], [""]),
    ("name", ["<A><a:6>"], _TITLES),
    *[("name", [f"<given> <A><a:{length}>"], [""]) for length in (4, 6, 10)],
    ("secret", ["AKIA<KEY:16>", "ghp_<key:36>", "sk-<key:32>"], [""]),
]
_HARD_NEGATIVE_TEMPLATES = [
    "<year>",
    "<9:3>",
    "<n> <a:5>",
    "<year>-<9:2>-<9:2>",
    "<n>/<n>/<year>",
    "<n> <A><a:4> <year>",
    "<year>-<year>",
    "<year> <A><a:3> <A><a:7> <A><a:9>",
    "Copyright <year> <A><a:5> <A><a:6> <body>",
    "the <A><a:5> <body>",
    "<n> <A><a:4> <A><a:6>",
    "<n>:<9:2>",
    "version <9>.<n>.<9>",
    "<A><a:5> <A><a:6>, Version <9>.<9>.",
    "<A:3> <A><a:6> <A><a:5> <A><a:6>, version <9>.",
    "<A:2> <A:2>-<A:2> <9>.<9>.",
    "<A><a:4> <A><a:6>",
    "<A><a:2>. <A><a:5> <A><a:3> <A><a:4>",
    "$<n>,<9:3>.<9:2>",
    "<n> <9:3> <9:3>",
    "<n>.<9:3>.000.000",
    "<9>.<9:15>",
    "order <9:8>",
    "ISBN 978-<9>-<9:3>-<9:5>-<9>",
    "commit <hex:40>",
    "checksum <hex:32>",
    "<A:2><9:3>",
    "(<n>) <n>, <n>, <9:3>",
    "@<a:6>",
]
# Map interchangeable words to their word class.
_WORD_CLASSES = {
    name: _PLACEHOLDER_VALUES[name] for name in ("given", "street", "body")
}
LEXICON = {
    word.strip(". ").lower(): f"<{name}>"
    for name, words in (
        _WORD_CLASSES | {"title": _TITLES, "deed": _PERSON_VERBS}
    ).items()
    for word in words
}
_FALLBACK_PROSE = (
    "the team met again and, after a long talk, left. We said that it was for the best"
)
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)(?::(\d+))?>")


def generate_training_passages(
    snippets: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list]]:
    """Generate ``count`` passages with their labelled spans. ``snippets`` must not contain PII."""
    rng = Random(seed)
    entity_specs = [
        (kind, *spec) for kind, spec in _ENTITY_TEMPLATES.items()
    ] + _EXTRA_ENTITY_TEMPLATES

    def render_template(template: str) -> str:
        def sample_placeholder(match: re.Match) -> str:
            return "".join(
                rng.choices(_PLACEHOLDER_VALUES[match[1]], k=int(match[2] or 1))
            )

        return _PLACEHOLDER_PATTERN.sub(sample_placeholder, template)

    def sample_words() -> str:
        words = (
            rng.choice(snippets) if snippets and rng.random() < 0.8 else _FALLBACK_PROSE
        ).split()
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(6)])

    def generate_heading() -> str:
        words = [*sample_words().title().split(), render_template("<A><a:4>")]
        return " ".join(rng.choices(words, k=rng.choice([1, 2, 2, 3, 5])))

    def generate_passage() -> tuple[str, list[Span]]:
        text, spans = sample_words(), []
        for _ in range(2):
            if rng.random() < 0.5:
                kind, templates, prefixes = rng.choice(entity_specs)
                prefix = rng.choice(prefixes)
                value, _, suffix = render_template(rng.choice(templates)).partition("|")
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + suffix + '"' * prefix.endswith('"')
            elif rng.random() < 0.6:
                text += render_template(rng.choice(_HARD_NEGATIVE_TEMPLATES))
            else:
                # A one-word sentence is a hard negative for an honorific such as "Prof."
                text += (
                    render_template(rng.choice(["", "by ", "<A><a:4>. ", "<a:4>.\n"]))
                    + generate_heading()
                )
            text += rng.choice(
                ["", "", "", ".", ",", rng.choice(string.punctuation) * 2]
            )
            text += rng.choice("     \n") + sample_words()
        return text, spans

    return [generate_passage() for _ in range(count)]
