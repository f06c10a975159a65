"""Customer journey analysis: sessions, funnels, baskets, navigation and identity."""
