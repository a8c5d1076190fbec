"""Lowercase gazetteers for the labeling functions. They need not be exhaustive: the classifier generalizes."""


def words(text: str) -> frozenset[str]:
    """Split ``text`` on whitespace into a set of words."""
    return frozenset(text.split())


# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = words("""
    alice amanda ana andreas andrew anna anne antonio barbara bob carlos carmen catherine charles christopher daniel
    david elizabeth emily emma francisco george hans isabel james jane javier jean jennifer jessica john josé joseph
    juan jürgen karen klaus laura linda lisa luis manuel margaret maria marie mark mary matthew michael michel monika
    nancy nathalie olivia patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang
""")
FAMILY_NAMES = words("""
    anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gómez gonzález
    harris hoffmann jackson johnson jones lee lefebvre leroy lewis lópez martin martínez meyer miller moore moreau
    müller pérez petit robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner walker weber
    williams wilson
""")

# Words indicating that a capitalized phrase names a place, organization, date or document rather than a person.
PUBLIC_NAME_WORDS = words("""
    agency airport association bank church city college committee commons company corporation council county court
    department foundation general group hospital hotel inc institute international lake library license ltd ministry
    museum national north policy public republic river school software south state states terms union united university
    monday tuesday wednesday thursday friday saturday sunday
""")

# Context words indicating that the following number or code is not PII.
NON_PII_CUES = words("""
    build checksum commit digest doi ean hash invoice isbn md5 model order part release revision serial sha sha1 sha256
    sku ticket tracking version
""")

STREET_WORDS = words(
    "ave avenue blvd boulevard drive lane place rd road square street terrace way"
)
EMAIL_TLDS = words("com de edu es eu fr gov info io net org uk")

# Known prefixes: issuer digits of the major card networks, common IBAN country codes and API key prefixes.
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
IBAN_COUNTRY_CODES = (
    "at",
    "be",
    "ch",
    "de",
    "es",
    "fr",
    "gb",
    "ie",
    "it",
    "nl",
    "pl",
    "pt",
)
API_KEY_PREFIXES = ("aiza", "akia", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
