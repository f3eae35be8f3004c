"""Fast word splitting shared by the operators that read whole texts in Python."""

#: Lowers A-Z and turns ASCII punctuation and control characters into word breaks; other bytes of UTF-8 stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as lower-case UTF-8; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
