"""Common person names by script and role, used for name detection and surrogate generation."""

from __future__ import annotations

from typing import NamedTuple

# If a word has multiple roles in a corpus, the alphabetically first role takes precedence.
FEMALE = "female"
MALE = "male"
SURNAME = "surname"
SURNAME_FEMALE = "surname of a woman"

FEMALE_TITLES = (
    "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа г-жа κυρία".split()
)
MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr господин г-н κύριος".split()
OTHER_TITLES = "Dr Prof".split()


class Script(NamedTuple):
    """A writing system's lowercase letters, names by role, and suffixes for synthetic names."""

    unicode_name: str
    vowels: str
    consonants: str
    names: dict[str, str]
    endings: dict[str, str]
    # Regex for feminine surname suffixes, where they differ. The default never matches.
    female_surname: str = "(?!)"


LATIN = Script(
    "Latin",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    {
        FEMALE: """
            Aisha Alice Amanda Anna Barbara Brigitte Carmen Catherine Charlotte Chloé Claire Claudia
            Cristina Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen Isabel Isabelle Jane
            Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie
            Marta Mary Monika Nancy Nathalie Olivia Patricia Petra Priya Rachel Sabine Sarah Sofia
            Sophie Susan Sylvie Ursula
        """,
        MALE: """
            Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel
            David Diego Edward François Giovanni Hans Henry Jacques James Javier John José Joseph
            Juan Jürgen Kevin Klaus Luis Lukas Manuel Marco Matthew Michael Miguel Mohammed Nicolas
            Oliver Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Samuel Stefan Steven
            Thomas William Wolfgang
        """,
        SURNAME: """
            Anderson Becker Bianchi Campbell Clark Davis Dubois Dupont Evans Fernández Fischer
            Fournier García Gómez Harris Hoffmann Jackson Johnson Jones Khan Kowalski Lefebvre López
            Martínez Miller Moore Moreau Müller Murphy Nguyen Novak Okafor Patel Pérez Robinson
            Rossi Sánchez Schmidt Schneider Silva Smith Tanaka Taylor Thompson Wagner Wilson
        """,
    },
    {
        FEMALE: "a ia ina ella ette",
        MALE: "o us an ert io",
        SURNAME: "son er ez ini ton",
    },
)
CYRILLIC = Script(
    "Cyrillic",
    "аеиоуыэюя",
    "бвгдзклмнпрстфхцчшщж",
    {
        FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        SURNAME: "Волков Иванов Козлов Кузнецов Лебедев Морозов Новиков Петров Смирнов Соколов",
        SURNAME_FEMALE: "Волкова Иванова Козлова Лебедева Морозова Новикова Петрова Смирнова",
    },
    {
        FEMALE: "ина ия ана",
        MALE: "ий ан им",
        SURNAME: "ов ин ев",
        SURNAME_FEMALE: "ова ина ева",
    },
    "(ва|на|ая)$",
)
GREEK = Script(
    "Greek",
    "αεηιουω",
    "βγδζθκλμνπρστφχξψ",
    {
        FEMALE: "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        MALE: "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        SURNAME: "Βλάχος Καραγιάννης Μακρής Νικολαΐδης Παπαδάκης Παπαδόπουλος",
        SURNAME_FEMALE: "Βλάχου Καραγιάννη Μακρή Νικολαΐδη Παπαδάκη Παπαδοπούλου",
    },
    {
        FEMALE: "ία ίνα",
        MALE: "ίνος άκος",
        SURNAME: "άκης ίδης",
        SURNAME_FEMALE: "άκη ίδου",
    },
    "[^ς]$",
)
SCRIPTS = (CYRILLIC, GREEK, LATIN)


def get_given_names(role: str) -> list[str]:
    return [name for script in SCRIPTS for name in script.names[role].split()]
