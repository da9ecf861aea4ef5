from sproutline.cli import main

main()
