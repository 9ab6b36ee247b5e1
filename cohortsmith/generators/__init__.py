"""Generative models for tabular data: a Gaussian copula, a conditional GAN and an autoencoder."""
