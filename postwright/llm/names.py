"""Detect likely person names in text and generate surrogate names of the same gender and script.

A name is a short sequence of capitalised words. It is accepted immediately if it starts with a title, a cue phrase or
a common given name. Otherwise, unless its context rules it out, it becomes a candidate that is resolved using
corpus-wide evidence; see `surrogates`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import dropwhile, takewhile
from random import Random
from typing import NamedTuple

import regex

FEMALE, MALE, UNKNOWN = range(3)


@dataclass(frozen=True)
class ScriptNameData:
    """A script's common given names and components for synthetic names. Endings are ordered female, male, neutral."""

    pattern: str
    given_names: tuple[str, str]
    consonants: str
    vowels: str
    given_endings: tuple[str, str, str]
    family_endings: tuple[str, str, str]


SCRIPTS = (
    ScriptNameData(
        r"\p{Cyrillic}",
        (
            "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        ),
        "бвгдзклмнпрст",
        "аеиоу",
        ("лина", "мир", "ня"),
        ("нова", "нов", "ненко"),
    ),
    ScriptNameData(
        r"\p{Greek}",
        ("Γεωργία Ελένη Κατερίνα Μαρία Σοφία", "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος"),
        "βγδκλμνπρστ",
        "αειο",
        ("νία", "νός", "νι"),
        ("πούλου", "πουλος", "γλου"),
    ),
    ScriptNameData(
        r"\p{L}",
        (
            "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Greta Hannah Isabel Jane Jennifer Julia "
            "Laura Linda Lucía Maria María Marie Mary Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula",
            "Ahmed Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph Juan "
            "Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Rahul Richard Robert Thomas William Wolfgang",
        ),
        "bdfgklmnprstv",
        "aeiou",
        ("lina", "rick", "ley"),
        ("son", "son", "son"),
    ),
)

# Honorifics that precede a name, indexed by the gender they imply.
_TITLES = (
    "Frau Madame Miss Mme Mrs Ms Señora Sra",
    "Herr Monsieur Mr Señor Sr",
    "Dr Mx Prof",
)
_TITLE_GENDERS = {
    title: gender for gender, titles in enumerate(_TITLES) for title in titles.split()
}
_GIVEN_NAME_GENDERS = {
    name: gender
    for script in SCRIPTS
    for gender, names in enumerate(script.given_names)
    for name in names.split()
}

_PRONOUN_GENDERS = dict.fromkeys(["she", "her", "hers"], FEMALE) | dict.fromkeys(
    ["he", "him", "his"], MALE
)

# Lowercase particles that can precede a family name.
_PARTICLES = (
    "al bin da de del della den der di dos du el ibn la le ten ter van von".split()
)

# A candidate that follows an article or contains one of these nouns is treated as an object, place or organisation.
_ARTICLES = "a an the".split()
_NON_PERSON_WORDS = set(
    "Agency Airport Association Avenue Bank Center Centre City College Committee Company Corp Corporation Council "
    "County Department Foundation Group Hospital Hotel Inc Institute Island Kingdom Lake Licence License Ltd Ministry "
    "Museum Office Policy Press Republic River Road School Society States Station Street University Version".split()
)

# Sentence-initial words and weekdays, which are capitalised and often precede a name without being part of it.
_SENTENCE_STARTERS = set(
    "After Also And As Ask At Because Before But By Call Contact Dear For From Hello Hi If In Later Meet Now On Or "
    "Please Since So Tell Thanks Then To Today When While With Yesterday "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
)
_MAX_NAME_WORDS = 4

_NAME_WORD_PATTERN = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+(?!\w)"
_NAME_SEQUENCE_RE = regex.compile(
    r"(?<![\w-])(?=[\p{Lu}n])"
    r"(?P<cue>(?:(?P<title>\L<titles>)\.? )++(?:\L<particles> ){0,2}|name is )?"
    rf"(?P<word>{_NAME_WORD_PATTERN})(?: (?:\p{{Lu}}\. )*+(?:\L<particles> ){{0,2}}(?!\L<titles>\b)(?P<word>{_NAME_WORD_PATTERN}))*+",
    titles=list(_TITLE_GENDERS),
    particles=_PARTICLES,
)
_AFTER_ARTICLE_RE = regex.compile(
    r"(?<=\b(?i:\L<articles>) (?:\p{Lu}{2,9} )?)", articles=_ARTICLES
)
_PRONOUN_RE = regex.compile(
    r"[^\p{Lu}\n]{0,80}?\b(?i:(\L<pronouns>))\b", pronouns=list(_PRONOUN_GENDERS)
)

_CAPITALISED_WORD_RE = regex.compile(
    r"\p{Lu}(?<![\p{L}\d_].)(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)*+(?![\d_])"
)

# Matches capitalised words and standalone lowercase words. Addresses and paths are skipped, as they lowercase names.
EVIDENCE_WORD_PATTERN = (
    rf"(?<!\S)\p{{Ll}}++(?=\p{{P}}*+(?!\S))|{_CAPITALISED_WORD_RE.pattern}"
)

# Cheap prefilter: every text that contains a candidate name matches this pattern.
NAME_HINT = rf"(?:{'|'.join(_TITLE_GENDERS)})\.? |name is |\p{{Lu}}\p{{Ll}}+ (?:(?:{'|'.join(_PARTICLES)}) )*\p{{Lu}}"

_NAME_SUFFIXES = tuple(
    ending
    for script in SCRIPTS
    for ending in (*script.given_endings, *script.family_endings)
)

# Common given names are tried this many times before falling back to synthetic names, which lengthen on collisions.
_COMMON_NAME_DRAWS = 10
_DRAWS_PER_SYLLABLE = 4


class NamePart(NamedTuple):
    """A lowercased `word` at index `place` of the name matched at offset `run`. `shape` is 'role:gender:script'."""

    run: int
    place: int
    word: str
    shape: str
    announced: bool


def _infer_gender(match: "regex.Match", first_word: str) -> int:
    """Infer gender from the title or a common given name, falling back to a pronoun before the next capital letter."""
    gender = min(
        [
            _GIVEN_NAME_GENDERS.get(first_word, UNKNOWN),
            *map(_TITLE_GENDERS.get, match.captures("title")),
        ]
    )
    pronoun_match = gender == UNKNOWN and _PRONOUN_RE.match(match.string, match.end())
    return (
        _PRONOUN_GENDERS.get(pronoun_match[1].lower(), UNKNOWN)
        if pronoun_match
        else gender
    )


def find_names(text: str) -> Iterator[NamePart]:
    """Yield a `NamePart` for each word of every confirmed (`announced`) or candidate name.

    A candidate has two to four distinct words. It must not follow an article, name an institution, or be an entire
    line ending in a full stop, which suggests a slogan rather than a signature.
    """
    for match in _NAME_SEQUENCE_RE.finditer(text):
        words = (
            match.captures("word")
            if match["cue"]
            else list(
                dropwhile(_SENTENCE_STARTERS.__contains__, match.captures("word"))
            )
        )
        is_sentence = text[match.start() - 1 : match.start()] in "\n" and text[
            match.end() : match.end() + 2
        ] in (".", ".\n")
        given_name_index = next(
            (
                index
                for index, word in enumerate(words[:-1])
                if word in _GIVEN_NAME_GENDERS
            ),
            None,
        )
        if match["cue"] or given_name_index is not None:
            words, is_confirmed = (
                words[0 if match["cue"] else given_name_index :][:_MAX_NAME_WORDS],
                True,
            )
            words = (
                list(takewhile(lambda word: word not in _NON_PERSON_WORDS, words))
                or words
            )
        elif 2 <= len(set(words)) == len(
            words
        ) <= _MAX_NAME_WORDS and _NON_PERSON_WORDS.isdisjoint(words):
            has_article = words[0].lower() in _ARTICLES or _AFTER_ARTICLE_RE.match(
                text, match.start()
            )
            if has_article or (is_sentence and words == match.captures("word")):
                continue
            is_confirmed = False
        else:
            continue
        gender = _infer_gender(match, words[0])
        for position, word in enumerate(words):
            script_index = next(
                index
                for index, script in enumerate(SCRIPTS)
                if regex.match(script.pattern, word)
            )
            role = "family" if position == len(words) - 1 else "given"
            yield NamePart(
                match.start(),
                position,
                word.lower(),
                f"{role}:{gender}:{script_index}",
                is_confirmed,
            )


def find_capitalised_words(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, word) for every capitalised word that could be part of a name."""
    return ((*match.span(), match[0]) for match in _CAPITALISED_WORD_RE.finditer(text))


def find_surrogate_collisions(text: str) -> set[str]:
    """Return the capitalised words in a text that could collide with the output of `draw_name`, lowercased."""
    words = map(str.lower, _CAPITALISED_WORD_RE.findall(text))
    return {
        word
        for word in words
        if word.endswith(_NAME_SUFFIXES) or word.capitalize() in _GIVEN_NAME_GENDERS
    }


def draw_name(shapes: str, attempt: int, random: Random) -> str:
    """Generate a lowercase name for the space-separated `shapes`. It is gender-neutral unless they imply one gender."""
    parsed_shapes = [shape.split(":") for shape in shapes.split()]
    given_shapes = [fields for fields in parsed_shapes if fields[0] == "given"]
    genders = {int(gender) for _, gender, _ in given_shapes or parsed_shapes} - {
        UNKNOWN
    }
    script = SCRIPTS[int(parsed_shapes[0][2])]
    gender = genders.pop() if len(genders) == 1 else UNKNOWN
    if given_shapes and gender != UNKNOWN:
        if attempt < _COMMON_NAME_DRAWS:
            return random.choice(script.given_names[gender].split()).lower()
        attempt -= _COMMON_NAME_DRAWS
    num_syllables = 2 + attempt // _DRAWS_PER_SYLLABLE
    syllables = (
        random.choice(script.consonants) + random.choice(script.vowels)
        for _ in range(num_syllables)
    )
    return (
        "".join(syllables)
        + (script.given_endings if given_shapes else script.family_endings)[gender]
    )
