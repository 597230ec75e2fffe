"""Reference data for person names: given names, titles and surname suffixes."""

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"

# Common given names by gender and script. Names that are also ordinary words are excluded.
_GIVEN_NAME_LISTS = (
    (
        FEMALE,
        "Alice Amanda Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma"
        " Fatima Greta Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia"
        " Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie"
        " Susan",
    ),
    (
        MALE,
        "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward François Giovanni Hans Henry"
        " Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel"
        " Mohammed Nicolas Pablo Paul Pedro Peter Pierre Richard Robert Stefan Thomas William",
    ),
    (
        FEMALE,
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    ),
    (
        MALE,
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ),
    (FEMALE, "Αικατερίνη Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία"),
    (MALE, "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος"),
)

# Maps each given name to its gender and its surrogate candidates.
GIVEN_NAMES = {
    name: (gender, tuple(names.split()))
    for gender, names in _GIVEN_NAME_LISTS
    for name in names.split()
}

# Maps each honorific to the gender it implies, if any.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof Доктор".split()),
}
# A period after any other title is a sentence boundary.
ABBREVIATED_TITLES = "Mrs Ms Mme Sra Mr Sr Dr Prof".split()

# Regex for self-introduction phrases in English, German, French, Spanish and Russian.
INTRODUCTIONS = "[Mm]y name is|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"

# Leading surname particles. They are not identifying, so they are preserved.
PARTICLES = "van der|van den|van|von|de la|del|de|da|di|du"

# Surname suffixes that indicate gender, longest first.
GENDERED_ENDINGS = "dóttir ская ский ова ева ина ová ova eva ska ski son ов ев ин ov ev ος ου ης".split()
