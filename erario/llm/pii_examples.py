"""Synthetic passages with labelled PII, for training when no labelled data is available.

Template syntax: `#` is a digit, `%` a hex digit, `{w}` a word, `{W}` a capitalised word, `{U}` an uppercase word, `{n}`
a number up to 255, `{N}` a larger number, `{K}` a random key, and `<a|b>` a choice. `«` and `»` delimit the entity
when the template also includes context words.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, digits, hexdigits

from erario.llm.semi_crf import Example, Span
from erario.llm.span_features import luhn_sum

_TITLE = "<Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra>"
_NAME = "<{W}|{W} {W}|{W} {W}>"
_SECRET_NAME = "<token|key|secret|password|api_key|API_KEY|access_token|apikey>"
_LOCAL_PART = "<{w}|{W}|{w}.{w}|{w}.##|{w}##|{w}_{w}|{w}-{w}|{w}+{w}|{W}.{W}>"
_TLD = "<com|org|net|de|fr|es>"
_CARD = "<################|#### #### #### ####|####-####-####-####|3##############|3### ###### #####>"
_DATE = "<##/##/19##|19##-##-##|##.##.19##>"

ENTITIES = {
    "email": (
        f"{_LOCAL_PART}@<{{w}}|{{w}}#.{{w}}|{{w}}.{{w}}|{{w}}-{{w}}>.{_TLD}",
        f"<{{w}}|{{w}}.{{w}}|{{w}}##> <at {{w}} dot|AT {{w}} DOT|[at] {{w}} [dot]|(at) {{w}} (dot)> {_TLD}",
    ),
    "ip": ("{n}.{n}.{n}.{n}", "2###:%%#:%%%#:%%%#:%#:%%%#:%%#:%%%#"),
    "card": (_CARD,),
    "phone": (
        "<+# (###) ###-####|+## ## #### ####|+## # ## ## ## ##|+###########>",
        "<(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##>",
        "<phone|tel|Tel|fax|mobile><:|> «<##########|0### #######|###-####>»",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "<DE|FR|ES>##<##################| #### #### #### #### ##| #### #### #### #### ####>",
    ),
    "birth_date": (f"<born|born on|DOB:|birth:|birthday> «{_DATE}»",),
    "address": (
        "<##|###|####> <{W}|{W} {W}> <Street|Avenue|Road|Lane|Drive|Boulevard>",
    ),
    "person": (
        f"{_TITLE}<.|> «{_NAME}»",
        f"<name is|Name is|Name:> «{_NAME}»",
        f"<Dear|Hi|Hello|Regards,|Sincerely,> «{_NAME}»",
    ),
    "secret": (
        f'{_SECRET_NAME}< = |=|: >"«{{K}}»"',
        f"<{_SECRET_NAME}< = |=|: >|Bearer >«{{K}}»",
        f"{_SECRET_NAME}< = |=|: >'«{{K}}»'",
    ),
}

# Text that resembles PII but is not. Card-like numbers are given an invalid check digit.
HARD_NEGATIVES = (
    _CARD,
    _CARD,
    _DATE,
    "<#|##|###|####|#####|########|##########|############|#.##|#,###.##|##:##|##:##:##|####-####|##-##|(####)|[##]>",
    "<{n}.{n}.{n}|v#.#.#|{N}.{n}.{n}.{n}|{n}.{n}.{N}.{n}|#.#.#.#.#>",
    "<ISBN 978-#-###-#####-#|order ###-#######|page ##|{W} ##|## {W} {W}|{w}##|#### {W}|# + ## = ##>",
    "{n} {N} {n} ## #### {n}<| ## ##| #### ####>",
    "<1|2|5|9># ## ## ## ##<| ##| ## ## ##>",
    '<commit|checksum|sha256|id|{w}|{w}><: | = | = "| >{K}<"|>',
    f'{_SECRET_NAME}<: | = | = "| ><{{w}}|{{W}}|##><"|>',
    f"{{w}} at {{w}}<| {{w}}|, {{w}} {{w}}| {{w}} {{w}} {{w}} {{w}}> {_TLD}",
    "<{W}|The|In|On|Is>. <{W}|{W} {W}>",
    "{W} {W} {W} {W}<| {W}| {W} {W} {W}>",
    "<Dear Sir|Dear Customer|Dear {w}|Hello World|Hi {w}|{W} {W}|{W} {W} {W}|the {U} {W} {W}|is {W}>",
    "<{U}{U}##{U}#{U}|{U}#{U}|{W}#{w}##{W}|%%%%%%%%-%%%%-%%%%-%%%%|https://{w}.com/{w}/####|{U}-#.#|(c) 20## {W} {W}>",
    "<@{w}|{w} @ ##|{w} at {w}|dot {w}|the dot|{w} dot com|name is {w}|Dr {w}|{w}#.{w}.com|{w}@#.#.#>",
)

# Oversample the entity kinds that have many context cues to learn.
_KINDS = (*ENTITIES, "birth_date", *["secret"] * 2, *["person"] * 5)
_KEY_ALPHABETS = (hexdigits[:16], ascii_letters + digits * 2)
_FILLER_WORD = "<{w}|{w}|{w}|{W}|{W}|<the|at|is|on|in>|<The|At|Is|{U}>>"
_SEPARATORS = (" ",) * 12 + (", ", ". ", ".\n", " | ", ": ", "### ", "*** ", " - ")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate passages of random words around one or two entities or hard negatives. Every eighth is filler only."""
    rng = Random(seed)
    return [
        _generate_passage(rng) if i % 8 else (_generate_filler(rng, 14), [])
        for i in range(count)
    ]


def _generate_passage(rng: Random) -> Example:
    text = _generate_filler(rng, rng.randrange(6))
    spans = []
    for remaining in reversed(range(rng.choice((1, 1, 2)))):
        kind = rng.choice(_KINDS) if rng.random() < 0.7 else None
        template = rng.choice(ENTITIES[kind] if kind else HARD_NEGATIVES)
        cue_and_value, _, suffix = _expand(template, rng).partition("»")
        cue, _, value = cue_and_value.rpartition("«")
        if template == _CARD:
            checksum_error = 0 if kind else rng.randrange(1, 10)
            value = value[:-1] + str(
                (checksum_error - luhn_sum(re.sub(r"\D", "", value[:-1]), 1)) % 10
            )
        # A value with a randomized cue is a negative example, so the model learns the cue words, not just their shapes.
        is_negative = bool(cue) and rng.random() < 0.5
        text += (
            re.sub(r"\w+", lambda match: _random_word_matching_case(match[0], rng), cue)
            if is_negative
            else cue
        ) + value
        if kind and not is_negative:
            spans.append(Span(kind, len(text) - len(value), len(text)))
        filler = _generate_filler(
            rng, rng.randrange(kind == "person", 3) if remaining else rng.randrange(7)
        )
        text += (
            suffix
            + rng.choice(_SEPARATORS)
            + (filler.lower() if kind == "person" else filler)
        )
    return text, spans


def _random_word_matching_case(word: str, rng: Random) -> str:
    return _expand("{W}" if word.istitle() else "{U}" if word.isupper() else "{w}", rng)


def _generate_filler(rng: Random, num_words: int) -> str:
    return "".join(
        _expand(_FILLER_WORD, rng) + rng.choice(_SEPARATORS) for _ in range(num_words)
    )


def _expand(template: str, rng: Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase + "éüñ", k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(digits),
        "%": lambda: rng.choice(hexdigits[:16]),
        "{w}": random_word,
        "{W}": lambda: random_word().capitalize(),
        "{U}": lambda: random_word().upper(),
        "{K}": lambda: "".join(
            rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.choice((24, 32, 40, 64)))
        ),
        "{n}": lambda: str(rng.randrange(rng.choice((10, 100, 256)))),
        "{N}": lambda: str(rng.randrange(256, 1000)),
    }
    while "<" in template:
        template = re.sub(
            "<([^<>]*)>", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub(r"[#%]|\{\w\}", lambda match: generators[match[0]](), template)
