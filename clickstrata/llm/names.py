"""Word lists for detecting personal names."""

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Barbara Camille Carmen Catherine Claire Claudia Elizabeth Emily Emma Helga Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika
        Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John
        Joseph José Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Paul Peter Philippe
        Pierre Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# English, French, German and Spanish titles that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Particles that begin Dutch, French, German, Italian, Portuguese and Spanish surnames.
PARTICLES = "da de del della den der di dos du la le van von".split()

# Gender-specific suffixes of Slavic and Greek surnames.
GENDERED_ENDINGS = """
    ov ova ev eva ski ska ов ова ев ева ин ина ский ская ος ου ης η ας α
""".split()
