"""Labelled training examples for the tagger: corpus passages with synthetic values injected.

Real leaks are rare and must not be copied, so secrets are generated in publicly known formats.
Non-secret values appear in the same contexts, otherwise the tagger would flag every non-word token.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from random import Random

NUM_EXAMPLES = 4000

_DIGITS = string.digits
_HEX = "0123456789abcdef"
_LOWER = string.ascii_lowercase
_ALPHANUMERIC = string.ascii_letters + string.digits
_SEPARATORS = """    ""''=:,;()[]<>"""

# Token prefixes used by well-known services.
_VENDOR_PREFIXES = (
    """ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ AIza hf_ npm_ pypi- SG.
    ya29.""".split()
)

_PASSWORD_NAMES = """password password passwd pwd pass passphrase passwort mot_de_passe
    contraseña""".split()
_KEY_NAMES = (
    """secret client_secret secret_key token auth_token access_token api_key apikey
    access_key private_key credential auth key""".split()
)
_SECRET_NAMES = _PASSWORD_NAMES + _KEY_NAMES
_NON_SECRET_NAMES = (
    """name user host port url path id request_id version timeout email date color model
    region title commit checksum""".split()
)
_PLACEHOLDERS = (
    """null None true false required string xxxxxxxx ******** <password> ${TOKEN}
    $API_KEY YOUR_API_KEY os.environ config.token getpass()""".split()
)

_ASSIGNMENT_TEMPLATES = (
    "{name}=\0",
    "{name} = '\0'",
    '{name} = "\0"',
    "{name}: \0",
    '"{name}": "\0",',
)
_ASSIGNMENT_TEMPLATES += (
    "export {name}=\0",
    "--{name} \0",
    "https://example.com/v1?{name}=\0&page=2",
)
_ASSIGNMENT_TEMPLATES += (
    "{name}:\n  \0",
    '{name} =\n    "\0"',
    "{name}: \0 # changed last week",
)
_COMMAND_TEMPLATES = (
    "mysql -u root \0",
    "mysqldump \0 shop",
    "mysql \0",
    "7z x \0 backup.7z",
)
_DIGEST_TEMPLATES = (
    '"integrity": "\0",',
    'integrity="\0"',
    "checksum \0",
    "digest: \0",
    "\0",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer \0",
    "Authorization: Basic \0",
    "postgres://admin:\0@db.example.com:5432/app",
    "https://deploy:\0@example.org/repo.git",
    "the {name} is \0",
    "my {name} is \0.",
    "log in with {name} \0",
)
_NON_SECRET_TEMPLATES = (
    "the {name} is \0",
    "see \0.",
    "contact \0,",
    "(\0)",
    "{name} \0",
)
_SENTENCE_TEMPLATES = (
    "the {name} is stored in the vault",
    "reset your {name} before the end of the week",
    "a {name} must never be shared with others",
    "the bearer of this letter has my authorization",
)


@dataclass(frozen=True)
class Example:
    """A UTF-8 text with the byte spans of its secrets and an optional file name.

    If the text is an excerpt, ``code_share`` is the fraction of code punctuation in the whole file.
    """

    text: bytes
    secrets: Sequence[tuple[int, int]] = ()
    file_name: str | None = None
    code_share: float | None = None


def generate_examples(
    passages: Sequence[Example], seed: int, count: int = NUM_EXAMPLES
) -> list[Example]:
    """Generate ``count`` examples: mostly passages with an injected phrase, plus small config files."""
    rng = Random(seed)
    examples = []
    for i in range(count):
        if rng.random() < 0.2:
            file_name = rng.choice([None, "app.env", "settings.yaml", "main.py"])
            examples.append(
                _concat_examples(
                    [_random_phrase(rng) for _ in range(3)], b"\n", file_name
                )
            )
            continue
        passage = passages[i % len(passages)] if passages else Example(b"")
        before, after = _split_passage(passage, rng)
        file_name = rng.choice([None, None, "notes.md"])
        parts = [before, _random_phrase(rng), after]
        example = _concat_examples(parts, rng.choice([b" ", b" ", b"\n"]), file_name)
        examples.append(replace(example, code_share=passage.code_share))
    return examples


def _split_passage(passage: Example, rng: Random) -> tuple[Example, Example]:
    if passage.secrets:
        return passage, Example(b"")
    words = passage.text.split(b" ")
    split_index = rng.randint(0, len(words))
    return Example(b" ".join(words[:split_index])), Example(
        b" ".join(words[split_index:])
    )


def _concat_examples(
    parts: Sequence[Example], separator: bytes, file_name: str | None
) -> Example:
    secrets, offset = [], 0
    for part in parts:
        secrets += [(offset + start, offset + end) for start, end in part.secrets]
        offset += len(part.text) + len(separator)
    return Example(separator.join(part.text for part in parts), secrets, file_name)


def _random_phrase(rng: Random) -> Example:
    """Generate a secret or non-secret value in a context that may or may not indicate its label."""
    random_templates = [_random_setting(rng)]
    is_secret, names, templates, generate_value = rng.choices(
        [
            (True, _SECRET_NAMES, random_templates, _random_opaque_secret),
            (True, _SECRET_NAMES, random_templates, _random_password),
            (False, _SECRET_NAMES, random_templates, _random_word_or_number),
            (False, _NON_SECRET_NAMES, random_templates, _random_non_secret),
            (
                True,
                _SECRET_NAMES,
                _ASSIGNMENT_TEMPLATES + _SECRET_TEMPLATES,
                _random_opaque_secret,
            ),
            (
                True,
                _PASSWORD_NAMES,
                _ASSIGNMENT_TEMPLATES + 2 * _SECRET_TEMPLATES,
                _random_password,
            ),
            (
                True,
                _SECRET_NAMES,
                _ASSIGNMENT_TEMPLATES + _SECRET_TEMPLATES,
                _random_vendor_token,
            ),
            (
                True,
                _NON_SECRET_NAMES,
                ("\0", "\0", "\0.", *_NON_SECRET_TEMPLATES),
                _random_vendor_token,
            ),
            (
                False,
                _NON_SECRET_NAMES,
                _ASSIGNMENT_TEMPLATES + _NON_SECRET_TEMPLATES,
                _random_non_secret,
            ),
            (
                False,
                _NON_SECRET_NAMES,
                ("\0", "\0", "\0.", "\0!!", "\0###", "\0%"),
                _random_non_secret,
            ),
            (
                False,
                _SECRET_NAMES,
                _ASSIGNMENT_TEMPLATES,
                lambda r: r.choice(_PLACEHOLDERS),
            ),
            (False, _SECRET_NAMES, _SENTENCE_TEMPLATES, lambda _: ""),
            (True, _NON_SECRET_NAMES, _COMMAND_TEMPLATES, _random_password_option),
            (False, _NON_SECRET_NAMES, _DIGEST_TEMPLATES, _random_prefixed_digest),
        ],
        weights=[5, 3, 3, 3, 5, 3, 2, 2, 3, 4, 1, 1, 0.7, 1],
    )[0]
    name = rng.choice(["", "", "", "db_", "app.", "x-"]) + rng.choice(names)
    name_variants = [name, name, name.upper(), name.title()]
    template = rng.choice(templates).format(name=rng.choice(name_variants))
    before, _, after = template.encode().partition(b"\0")
    text = before + generate_value(rng).encode()
    return Example(text + after, [(len(before), len(text))] if is_secret else [])


def _random_setting(rng: Random) -> str:
    """Generate a name/value template with random separators and words, to avoid overfitting to a syntax."""

    def random_separators(max_count: int) -> str:
        return _random_string(rng, _SEPARATORS, 1, max_count)

    def random_words(max_count: int) -> str:
        return "".join(
            f" {_random_string(rng, _LOWER, 1, 7)} "
            for _ in range(rng.randint(0, max_count))
        )

    delimiter = rng.choice(
        [random_separators(4), random_separators(4), " " + random_words(2)]
    )
    return f"{random_words(2)}{random_separators(2)}{{name}}{delimiter}\0{rng.choice([random_separators(3), ''])}{random_words(1)}"


def _random_word_or_number(rng: Random) -> str:
    word = _random_string(rng, _LOWER, 2, 14)
    return rng.choice(
        [word, word.title(), word.upper(), _random_string(rng, _DIGITS, 1, 5)]
    )


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_vendor_token(rng: Random) -> str:
    """Generate a token that is identifiable by its format alone."""
    generators = [
        lambda: rng.choice(_VENDOR_PREFIXES)
        + _random_string(rng, _ALPHANUMERIC, 20, 50),
        lambda: rng.choice(_VENDOR_PREFIXES)
        + _random_string(rng, _ALPHANUMERIC + "-_", 24, 60)
        + "A",
        lambda: rng.choice(["AKIA", "ASIA"])
        + _random_string(rng, _ALPHANUMERIC.upper(), 16),
        lambda: f"xoxb-{_random_string(rng, _DIGITS, 12)}-{_random_string(rng, _ALPHANUMERIC, 24)}",
        lambda: ".".join(
            prefix + _random_string(rng, _ALPHANUMERIC, 20, 60)
            for prefix in ("eyJ", "eyJ", "")
        ),
    ]
    return rng.choice(generators)()


def _random_opaque_secret(rng: Random) -> str:
    """Generate a secret that is only identifiable from its context."""
    generators = [
        lambda: _random_string(rng, _HEX, 16, 64),
        lambda: _random_string(rng, _ALPHANUMERIC, 10, 48),
        lambda: _random_string(rng, _ALPHANUMERIC + "+/", 20, 60)
        + rng.choice(["", "=", "=="]),
        lambda: _random_string(rng, _ALPHANUMERIC + "!#$%*-_", 8, 20),
    ]
    return rng.choice(generators)()


def _random_password(rng: Random) -> str:
    """Generate a human-style password: a word followed by a number."""
    word = _random_string(rng, _LOWER, 4, 9)
    number = _random_string(rng, _DIGITS, 1, 4)
    return rng.choice([word, word.title()]) + number + rng.choice(["", "", "!", "$"])


def _random_password_option(rng: Random) -> str:
    """Generate a ``-p<password>`` argument. The flag is attached, so it counts as part of the secret."""
    return "-p" + rng.choice(
        [_random_password(rng), _random_string(rng, _ALPHANUMERIC, 8, 20)]
    )


def _random_prefixed_digest(rng: Random) -> str:
    """Generate a digest prefixed with its algorithm, as used in lock files and script tags."""
    bits, padding = rng.choice([(256, "="), (384, ""), (512, "==")])
    return (
        f"sha{bits}-{_random_string(rng, _ALPHANUMERIC + '+/', -(-bits // 6))}{padding}"
    )


def _random_non_secret(rng: Random) -> str:
    """Generate an identifier, address or number that is not a credential."""
    a, b, c = (_random_string(rng, _LOWER, 2, 9) for _ in range(3))
    randint = rng.randint
    generators = [
        lambda: f"{a}.{rng.choice([b, randint(1, 99)])}@{c}{rng.choice(['', randint(0, 9)])}.example.com",
        lambda: f"https://{a}.example.org/{b}/{randint(1, 99999)}",
        lambda: f"/{a}/{b}_{c}.txt",
        lambda: ".".join(str(randint(0, 255)) for _ in range(randint(2, 4))),
        lambda: f"+{randint(1, 49)} ({randint(200, 999)}) 555-{randint(1000, 9999)}",
        lambda: f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:{randint(0, 59):02}:00Z",
        lambda: _random_string(rng, _DIGITS, 1, 19),
        lambda: "-".join(
            _random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: rng.choice([a, a.title()]) + b.title() + c.title(),
        lambda: rng.choice([str.lower, str.upper])(
            rng.choice(["_", "-", ""]).join([a, b, c])
        ),
        lambda: rng.choice([a, a.upper()])[:4] + str(randint(1, 999)),
    ]
    return rng.choice(generators)()
