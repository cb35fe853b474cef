"""Operations for preparing language-model training text: cleaning, scoring, deduplication, mixing."""
