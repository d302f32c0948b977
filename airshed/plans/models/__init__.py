"""Statistical and machine learning models of PM2.5, smoke and fires."""
