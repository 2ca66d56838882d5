"""Word lists and character classes shared by PII detection and surrogate generation."""

# Latin, Greek and Cyrillic letters. Scripts written without spaces act as mention boundaries.
LETTER = "a-zA-ZÀ-ÖØ-öø-ɏΆ-ώЀ-ӿḀ-ỿ"
# Java tests character class ranges sequentially, so reject the most common range first.
START = f"(?<![a-z])(?<![{LETTER}0-9])"
END = f"(?![{LETTER}0-9])"

# Common given names: alternating female and male pools for the Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = tuple(
    pool.split()
    for pool in (
        """Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia
        Priya Sarah Sophie Susan Ursula""",
        """Ahmed Alejandro Andrew Antonio Carlos Charles Daniel David François George Hans James
        Javier John José Joseph Juan Jürgen Klaus Louis Matthew Michael Mohammed Nicolas Paul Peter
        Pierre Richard Robert Thomas William""",
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
    )
)

# Titles that precede a name.
FEMALE_TITLES = "Mrs Ms Miss Lady Frau Madame Mme Señora Sra Госпожа Κυρία".split()
MALE_TITLES = "Mr Sir Herr Herrn Monsieur Señor Господин Κύριος".split()
OTHER_TITLES = "Dr Prof Professor Doctor Senator Judge Officer".split()
HONORIFICS = [*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES]

# Salutations after which even a single capitalised word is treated as a name.
GREETINGS = (
    "Dear Hi Hello Thanks Regards Cheers Hallo Liebe Lieber Bonjour Hola".split()
)

# Context words that often appear immediately before or after a full name.
NAME_LEFT_CONTEXT_WORDS = (
    """by with named called contact cc attn author name signed sincerely regards thank
    ask asked told met meet said says am colleague friend patient manager director president coach
    ceo wife husband""".split()
)
NAME_RIGHT_CONTEXT_WORDS = """said says wrote writes told asked replied added explained argued agreed joined died
    born who sagte schrieb dijo dit""".split()

# Lowercase particles that appear between the parts of a name.
PARTICLES = "van von der den de del della di da dos du la le ter zu al bin ibn".split()

# Common family names, and suffixes that are rare in other words.
FAMILY_NAMES = (
    """Ali Brown Chen Clark Davis Dubois Fischer Garcia García Gupta Harris Jones Khan
    Kim Kumar Lee Lewis Li Liu Martin Meyer Miller Moore Müller Murphy Nguyen Patel Rossi Santos
    Sato Schmidt Schneider Sharma Silva Singh Smith Suzuki Tanaka Taylor Wang Weber Williams
    Zhang""".split()
)
FAMILY_NAME_SUFFIXES = (
    """son sen dóttir ski ska sky ov ova enko escu ndez guez chez quez mann poulos ов
    ова ев ева""".split()
)

# Words that are capitalised at the start of a sentence or in dates, but are not names.
STOP_WORDS = """the this that these those an and or but if when while as at for from in into of on
    to so then there here it its he she we they you his her our their my your is are was were be has
    have had not no yes all everyone team what which how why please see after before however also
    today yesterday tomorrow monday tuesday wednesday thursday friday saturday sunday january
    february march july september october november december das die ein eine und les une et los las
    una""".split()

# Words that mark a capitalised phrase as a location or an organisation.
NON_PERSON_WORDS = (
    """street road avenue square bridge airport station city county river lake island
    university college school institute hospital museum library centre center church hotel bank
    company corporation inc ltd gmbh group foundation association society department ministry
    council committee court award prize club news times""".split()
)

# Gendered family name suffixes in Russian, Polish, Czech, Icelandic and Greek.
GENDERED_SUFFIXES = """ов ова ев ева ин ина ский ская ski ska cki cka ová son dóttir
    ος ου ης η ας α""".split()

# Character substitution classes, as (characters to match, replacement alphabet) pairs.
CHARACTER_CLASSES = (
    ("0-9", "0123456789"),
    ("аеёиоуыэюяієї", "аеиоу"),
    ("Ѐ-ӿ", "бвгдзклмнпрстфх"),
    ("αεηιουωάέήίόύώϊϋ", "αεηιου"),
    ("Ά-ώ", "βγδζθκλμνπρτφχ"),
    ("aeiouà-æè-ïò-öø-üơưạ-ự", "aeiou"),
    ("a-zß-öø-ɏḀ-ỿ", "bcdfghklmnprstvz"),
)
