"""Common names and titles by script and gender, used for both name detection and surrogate generation."""

import unicodedata

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, UNGENDERED, FAMILY)
LATIN = "LATIN"
CYRILLIC = "CYRILLIC"
GREEK = "GREEK"
HAN = "CJK"

NAMES = {
    (LATIN, FEMALE): (
        "alice anna barbara camille carmen chloé claudia elizabeth emily emma isabel jennifer jessica julia "
        "katharina laura linda lucía maria maría marie mary nathalie olivia patricia sabine sarah sophie susan"
    ),
    (LATIN, MALE): (
        "andreas antonio carlos daniel david françois george jacques james javier john josé joseph juan jürgen "
        "klaus luis manuel matthew michael nicolas paul peter pierre richard robert stefan thomas william"
    ),
    (
        LATIN,
        UNGENDERED,
    ): "alex charlie dominique jamie kim morgan robin sam sasha taylor",
    (LATIN, FAMILY): (
        "anderson becker bernard davies dubois durand evans fernández fischer garcía gonzález johnson jones "
        "lefebvre lópez martínez meyer miller moreau müller schmidt schneider smith wagner williams wilson"
    ),
    (
        CYRILLIC,
        FEMALE,
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        CYRILLIC,
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    (GREEK, FEMALE): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    (GREEK, MALE): "γιάννης γιώργος δημήτρης κωνσταντίνος νίκος παναγιώτης χρήστος",
}
# Common characters in Chinese names.
HAN_CHARACTERS = {
    FEMALE: "丽娜婷敏梅燕玲秀芳英萍雪霞静",
    MALE: "伟军刚勇峰强杰波涛磊超辉鹏龙",
    FAMILY: "何刘吴周孙张徐朱李杨林王罗胡赵郭陈马高黄",
}
# Titles that precede a name, mapped to the gender they imply. Only abbreviated titles may have a full stop.
TITLES = {
    **dict.fromkeys(
        "Doña Frau Madame Mlle Mme Mrs Ms Señora Sra Srta Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Herr Herrn Monsieur Mr Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Mx Prof".split(), UNGENDERED),
}
ABBREVIATED_TITLES = {
    "Dr",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Prof",
    "Sr",
    "Sra",
    "Srta",
}
# Titles that follow a Chinese name.
HAN_TITLES = {"先生": MALE, "女士": FEMALE, "小姐": FEMALE}

GIVEN_NAMES = {
    name: kind
    for (_, kind), names in NAMES.items()
    if kind in (FEMALE, MALE)
    for name in names.split()
}


def get_script(character: str) -> str:
    """Return a letter's script, taken from the first word of its Unicode name."""
    return unicodedata.name(character, "").partition(" ")[0]
