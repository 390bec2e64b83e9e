"""Regex patterns for English, French, German and Spanish street addresses.

A match requires a house number, a capitalised name and a street type, to avoid false positives in prose about roads.
"""

import re

# Street types follow the name in English and German, and precede it in French and Spanish.
ENGLISH = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
FRENCH = "[Aa]llée|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Ii]mpasse|[Qq]uai|[Rr]ue"
GERMAN = "allee|gasse|straße|strasse|weg"
SPANISH = "[Aa]venida|[Cc]alle|[Pp]aseo|[Pp]laza"
PARTICLES = "de|del|des|du|la|las|los"

NUMBER = r"[1-9][0-9]{0,4}[A-Za-z]?"
WORD = r"[A-ZÀ-ÖØ-Þ][^\W\d_]{1,30}"
NAME = rf"{WORD}(?:[ -]{WORD}){{0,2}}"
LAYOUTS = (
    rf"{NUMBER} {NAME} (?:{ENGLISH})",
    rf"{NUMBER},? (?:{FRENCH})(?: (?:{PARTICLES})){{0,2}} {NAME}",
    rf"(?:{WORD}-){{0,2}}{WORD}(?:{GERMAN}|-(?:{GERMAN.title()})) {NUMBER}",
    rf"(?:{SPANISH})(?: (?:{PARTICLES})){{0,2}} {NAME},? {NUMBER}",
)
ADDRESS = rf"(?<![\w-])({'|'.join(LAYOUTS)})(?!\w)"
# Words preserved from the lower-cased address so that its surrogate still looks like an address.
PRESERVED_WORDS = re.compile(
    rf"(?i)(\b(?:{ENGLISH}|{FRENCH}|{SPANISH}|{PARTICLES})\b|(?:{GERMAN})\b)"
)
