"""Default tag vocabulary for the CLI."""

from reelmark.functions.tags import Vocabulary

# The 52 film tags in bitmask order. Stored masks depend on this order, so adding a tag requires a
# catalog migration. Only the first 50 appear in prompts.
DEFAULT_VOCABULARY = Vocabulary(
    tags=tuple("""
        lighthearted melancholic bittersweet bleak uplifting tense satirical heartwarming darkly-comic
        existentialist thought-provoking mind-bending nostalgic subversive redemption forbidden-love
        power-corruption identity-crisis survivalist slow-burn breakneck visually-immersive
        stylized-choreography dreamlike dialogue-heavy action-packed star-vehicle character-study
        cult-favorite family-oriented lore-rich silence-utilizing provocative political whimsical gritty
        tragic suspenseful comedic intimate psychedelic dystopian post-apocalyptic sentimental
        multi-layered morally-ambiguous sprawling atmospheric raw exuberant adventure violence
        """.split()),
    withheld=frozenset({"adventure", "violence"}),
)
