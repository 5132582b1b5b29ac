"""Given names, titles and phrases used to detect person names."""

# Common given names by script and gender. Surrogates come from the same list as the original.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Claudia Elena Elizabeth Emily Emma "
        "Fatima Françoise Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía "
        "Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie "
        "Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Francisco "
        "François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Manuel "
        "Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert "
        "Stefan Thomas William Wolfgang"
    ).split(),
    ("cyrillic", "female"): (
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name; the abbreviations may end with a period.
ABBREVIATED_TITLES = "Dr Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()
UNABBREVIATED_TITLES = "Frau Herr Madame Miss Monsieur Señor Señora".split()

# Self-introduction phrases, matched case-insensitively.
INTRODUCTION_PHRASES = (
    "ich heiße",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mein name ist",
    "mi nombre es",
    "my name is",
    "меня зовут",
)

# Particles that join the parts of a name.
SURNAME_PARTICLES = "bin da de del della den der di dos du la le van von".split()

# Surname suffixes that indicate gender.
GENDERED_SUFFIXES = (
    "dóttir son ová ova ov ska ski ова ов ева ев ина ин ская ский πούλου πουλος"
).split()
