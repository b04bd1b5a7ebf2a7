"""Synthetic training examples for the secret tagger. All credentials are randomly generated."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from random import Random

# A text and the (start, end) offsets of each secret in it.
Example = tuple[str, list[tuple[int, int]]]

# Variable and config names that typically hold credentials, and names of non-secret settings.
SECRET_NAMES = (
    "password passwd pwd passphrase db_pass secret client_secret secret_key access_key api_key"
    " apiKey x-api-key private_key token auth_token auth credential credentials"
).split()
PLAIN_NAMES = (
    "name user host port path title version timeout region color encoding id date class type"
    " token_count key_name password_hint author"
).split()
PLAIN_WORDS = (
    "the a of and to in is for with was that please see update request server default example"
    " localhost enabled required configuration administrator internationalization application"
    " summer dragon garden window market password secret token key größer français"
).split()
ASSIGNMENT_TEMPLATES = (
    *('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}",', "{}='{}'"),
    *("--{} {}", "?{}={}&page=2", "the {} is {}"),
)
# An auth header and a connection URL, where the context identifies the value as a credential.
CREDENTIAL_TEMPLATES = ("Authorization: Bearer {}", "db://admin:{}@localhost/main")
# Source code snippets with a placeholder for a non-secret name or value.
CODE_TEMPLATES = (
    "x = self.{}(y)",
    "return {}",
    "('{}', 1)",
    "def {}(x):",
    "import {}",
    '["{}"]',
    "({})",
)
# Documented access token prefixes and the typical token length after the prefix.
TOKEN_LENGTH_BY_PREFIX = {
    "ghp_": 36,
    "glpat-": 20,
    "xoxb-": 40,
    "sk-": 48,
    "sk_live_": 24,
    "AIza": 35,
    "npm_": 36,
}

_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_examples(
    base_examples: Sequence[Example], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield base examples or random words, each with one credential or hard negative inserted."""
    rng = Random(seed)
    for index in range(count):
        if base_examples and index % 4:
            text, spans = base_examples[index % len(base_examples)]
        else:
            text, spans = " ".join(rng.choices(PLAIN_WORDS, k=rng.randrange(12))), []
        is_secret = rng.random() < 0.4
        template, value = (
            _generate_credential(rng) if is_secret else _generate_hard_negative(rng)
        )
        insert_offsets = (
            [0]
            if spans
            else [0, *(i + 1 for i, char in enumerate(text) if char == " ")]
        )
        offset, statement = rng.choice(insert_offsets), template.format(
            value
        ) + rng.choice(" \n")
        spans = [(start + len(statement), end + len(statement)) for start, end in spans]
        start = offset + template.index("{}")
        yield text[:offset] + statement + text[offset:], spans + [
            (start, start + len(value))
        ] * is_secret


def _generate_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _generate_numbered_word(rng: Random) -> str:
    word = rng.choice((str, str.title))(
        rng.choice([w for w in PLAIN_WORDS if len(w) > 4])
    )
    return word + _generate_string(rng, string.digits, rng.randint(1, 4))


def _generate_assignment(rng: Random, names: Sequence[str]) -> str:
    name = rng.choice((str, str.upper))(rng.choice(names))
    return rng.choice(ASSIGNMENT_TEMPLATES).format(name, "{}")


def _generate_credential(rng: Random) -> tuple[str, str]:
    prefix, length = rng.choice(list(TOKEN_LENGTH_BY_PREFIX.items()))
    high_entropy_secrets = [
        prefix + _generate_string(rng, _ALPHANUMERIC, length),
        "AKIA" + _generate_string(rng, string.ascii_uppercase + string.digits, 16),
        "eyJ"
        + ".".join(
            _generate_string(rng, _ALPHANUMERIC + "_-", size) for size in (33, 60, 43)
        ),
        _generate_string(rng, _ALPHANUMERIC + "+/", rng.randint(24, 80))
        + "=" * rng.randrange(3),
        _generate_string(rng, _ALPHANUMERIC, rng.randint(20, 70)),
        _generate_string(rng, "0123456789abcdef", rng.choice((32, 40, 64))),
    ]
    # These values are only identifiable as secrets from the preceding context.
    contextual_secrets = [
        _generate_string(rng, _ALPHANUMERIC, rng.randint(8, 19)),
        _generate_numbered_word(rng),
    ]
    secret_template = rng.choice(
        [_generate_assignment(rng, SECRET_NAMES)] * 6 + list(CREDENTIAL_TEMPLATES)
    )
    if rng.random() < 0.4:
        return secret_template, rng.choice(contextual_secrets)
    return rng.choice(
        (secret_template, "{}", _generate_assignment(rng, PLAIN_NAMES))
    ), rng.choice(high_entropy_secrets)


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    words = rng.choices(PLAIN_WORDS, k=rng.randint(2, 5))
    number = _generate_string(rng, string.digits, rng.randint(1, 19))
    non_secrets = [
        words[0],
        *[_generate_numbered_word(rng)] * 4,
        words[0] + number[:2] + words[1],
        number,
        f"{number[:4]}-{number[-2:]}-{number[:2]}T{number[-2:]}",
        "".join(words),
        "".join(word.title() for word in words) + rng.choice(("", number[:2])),
        rng.choice((str, str.upper))(rng.choice("_/-.").join(words)),
        f"{words[0]}.{number[:2]}@{words[1]}{number[0]}.example.org",
        "-".join(
            _generate_string(rng, "0123456789abcdef", size) for size in (8, 4, 4, 4, 12)
        ),
    ]
    if rng.random() < 0.1:
        return _generate_assignment(rng, SECRET_NAMES), rng.choice(
            ("null", "None", "true", "***")
        )
    templates = "{}", rng.choice(CODE_TEMPLATES), _generate_assignment(rng, PLAIN_NAMES)
    return rng.choice(templates), rng.choice(non_secrets)
